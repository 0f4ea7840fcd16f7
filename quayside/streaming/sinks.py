"""Micro-batch sinks for consumers. Each sink writes only the keys affected by the batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from quayside.frames import cached
from quayside.operators.changes import is_insert, get_latest_records
from quayside.operators.history import (
    END,
    START,
    apply_ledger_changes,
    build_ledger_rows,
    get_affected_versions,
    add_validity_intervals,
    extract_versions,
)
from quayside.tables.keyed_table import KeyedTable
from quayside.tables.table import Positions, Table
from quayside.tables.workspace import materialize

# Maps each row to zero or more rows, independently of the other rows in its batch.
RowTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AppendSink:
    """Appends new rows after transforming them with ``derive``, such as a filter or lookup join."""

    table: Table
    derive: RowTransform

    def apply(self, batch: DataFrame, positions: Positions) -> None:
        self.table.append(self.derive(batch), positions=positions)

    def rederive(self, source: Table, old_version: int, new_version: int) -> None:
        """Recompute after source deletes: by partition if partitioning matches, else in full."""
        positions = {source.name: new_version}
        if source.partition_by and source.partition_by == self.table.partition_by:
            changed_partitions = source.changed_partitions(old_version, new_version)
            recomputed = self.derive(
                source.read_partitions(changed_partitions, new_version)
            )
            self.table.replace_partitions(
                changed_partitions, recomputed, positions=positions
            )
        else:
            self.table.replace(
                self.derive(source.read(new_version)), positions=positions
            )


@dataclass(frozen=True)
class UpsertSink:
    """Merges a change log into a table keyed by row_id that stores ``view`` of the current rows.

    Only the latest record per row_id matters, so the target is never read. The view must keep
    row_id and may filter, project and union, so an update can move a row into or out of the view.
    """

    table: KeyedTable
    view: RowTransform

    def apply(self, batch: DataFrame, positions: Positions) -> None:
        with cached(get_latest_records(batch)) as latest:
            self.table.replace_keys(
                latest, self.view(latest.where(is_insert())), positions=positions
            )


@dataclass(frozen=True)
class LedgerSink:
    """Merges a change log into a ledger of numbered versions per key (a single column)."""

    table: KeyedTable
    columns: Sequence[str]

    def apply(self, batch: DataFrame, positions: Positions) -> None:
        (key,) = self.table.key
        self.table.create(build_ledger_rows(batch, key, self.columns).schema)
        deletes = batch.where(~is_insert())
        ledger = apply_ledger_changes(
            self.table.read_keys(deletes), batch, key, self.columns
        )
        self.table.replace_keys(deletes, ledger, positions=positions)


@dataclass(frozen=True)
class IntervalSink:
    """Maintains validity intervals per ``key`` from a change log that may arrive out of order.

    The table is keyed by version. Intervals that end before a key's earliest new version cannot
    change, so versions that arrive in order rewrite only the open interval.
    """

    table: KeyedTable
    key: str
    columns: Sequence[str]

    def apply(self, batch: DataFrame, positions: Positions) -> None:
        new_versions = extract_versions(batch, self.key, self.columns)
        self.table.create(new_versions.withColumn(END, col(START)).schema)
        affected = materialize(
            get_affected_versions(self.table.read(), new_versions, self.key), "reopened"
        )
        intervals = add_validity_intervals(affected.union(new_versions), self.key)
        self.table.replace_keys(affected, intervals, positions=positions)


@dataclass(frozen=True)
class TotalsSink:
    """Maintains running totals of appended rows per table key, updated with each batch.

    The table has row_count, plus ``<name>_sum``, ``<name>_count`` and ``<name>_avg`` over the
    non-null values of each expression in ``terms``. Only rows matching ``where`` are included.
    """

    table: KeyedTable
    terms: Mapping[str, Column]
    where: Column | str = "true"

    def apply(self, batch: DataFrame, positions: Positions) -> None:
        aggs = {"row_count": count("*")}
        for name, expr in self.terms.items():
            aggs |= {f"{name}_sum": F.sum(expr), f"{name}_count": count(expr)}
        grouped = batch.where(self.where).groupBy(*self.table.key)
        delta = materialize(
            grouped.agg(*(agg.alias(name) for name, agg in aggs.items())), "sums"
        )
        self.table.create(self._with_averages(delta).schema)
        combined = self.table.read_keys(delta).select(*delta.columns).union(delta)
        totals = combined.groupBy(*self.table.key).agg(
            *(F.sum(name).alias(name) for name in aggs)
        )
        # Cast back to the batch schema, or summing would widen decimal types with every batch.
        totals = self._with_averages(totals.to(delta.schema))
        self.table.replace_keys(delta, totals, positions=positions)

    def _with_averages(self, totals: DataFrame) -> DataFrame:
        return totals.withColumns(
            {
                f"{name}_avg": try_divide(f"{name}_sum", f"{name}_count")
                for name in self.terms
            }
        )

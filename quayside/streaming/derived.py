"""Materialized views that are refreshed incrementally from changes to their source tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Flag, StrEnum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, struct

from quayside.frames import union_with_label
from quayside.operators.grouping import aggregate_by_key
from quayside.operators.history import get_affected_versions, add_validity_intervals
from quayside.operators.skew import skew_join
from quayside.tables.keyed_table import KeyedTable
from quayside.tables.table import Positions
from quayside.tables.workspace import freeing_scratch, materialize

_LONE_PARENT = "_lone_parent"
_IS_FIGURES = "_is_figures"


class RefreshMode(StrEnum):
    """The type of refresh that was performed."""

    NONE = "none"
    INCREMENTAL = "incremental"
    FULL = "full"


class KeepUnmatched(Flag):
    """Which sides of a materialized join keep their unmatched rows, as in an outer join."""

    NEITHER = 0
    PARENTS = auto()
    CHILDREN = auto()
    BOTH = PARENTS | CHILDREN


@dataclass(frozen=True)
class ChangeSet:
    """The changes to a source between two versions: old rows removed and new rows written."""

    source: KeyedTable
    old_version: int
    new_version: int
    retired_keys: DataFrame

    def old_rows(self) -> DataFrame:
        return self.source.read_keys(self.retired_keys, self.old_version)

    def new_rows(self) -> DataFrame:
        return self.source.read_written(self.old_version, self.new_version)

    def all_rows(self) -> DataFrame:
        return self.source.read(self.new_version)


class DerivedTable(ABC):
    """A materialized view stored in ``table``, built on keyed tables or other derived tables.

    The source versions are committed atomically with the rows. A refresh is therefore idempotent,
    and can be resumed after an interruption anywhere in the dependency chain.
    """

    def __init__(self, table: KeyedTable, *sources: KeyedTable | DerivedTable):
        self.table = table
        self._upstream = [
            source for source in sources if isinstance(source, DerivedTable)
        ]
        self._sources = [
            item.table if item in self._upstream else item for item in sources
        ]
        if len({item.name for item in self._sources}) < len(
            {item.path for item in self._sources}
        ):
            raise ValueError(f"the sources of {table.name} must have different names")

    def read(self) -> DataFrame:
        return self.table.read()

    @freeing_scratch()
    def refresh(self) -> RefreshMode:
        """Refresh upstream derived tables, then this table.

        A full refresh happens only on the first run and after a source has been overwritten.
        """
        for upstream in self._upstream:
            upstream.refresh()
        committed = self.table.positions()
        latest = {source.name: source.version_number() for source in self._sources}
        if committed == latest:
            return RefreshMode.NONE
        changes = [
            _get_change_set(source, committed, latest) for source in self._sources
        ]
        if all(changes):
            self._update(changes, latest)
            return RefreshMode.INCREMENTAL
        inputs = [source.read(latest[source.name]) for source in self._sources]
        self.table.replace(self._compute(inputs), latest)
        return RefreshMode.FULL

    @abstractmethod
    def _compute(self, inputs: Sequence[DataFrame]) -> DataFrame:
        """Compute the rows to store from one DataFrame per source."""

    @abstractmethod
    def _update(self, changes: Sequence[ChangeSet], positions: Positions) -> None:
        """Update the table incrementally from one change set per source."""


class MaterializedJoin(DerivedTable):
    """A materialized join of ``child`` to ``parent``, projected to ``columns``.

    ``foreign_key`` is the child column that references the parent's key. The result has the child's
    key, which must be unique or include that column. Only children that changed, or whose parent
    changed, are rejoined. An unmatched parent retained by ``keep_unmatched`` is stored under its
    own key, and re-evaluated only if it changed or one of its children was added or removed.
    """

    def __init__(
        self,
        table: KeyedTable,
        parent: KeyedTable | DerivedTable,
        child: KeyedTable | DerivedTable,
        foreign_key: str,
        columns: Sequence[str],
        keep_unmatched: KeepUnmatched = KeepUnmatched.NEITHER,
    ):
        super().__init__(table, parent, child)
        (self._parent_key,) = self._sources[0].key
        if table.key != self._sources[1].key:
            raise ValueError(f"table {table.name} must have the key of the child table")
        if not (self._sources[1].unique or foreign_key in table.key):
            raise ValueError(f"the child's key must be unique or include {foreign_key}")
        self._reference = foreign_key
        self._columns = list(dict.fromkeys([*columns, *table.key]))
        self._child_key = table.key
        self._partnerless = keep_unmatched
        if KeepUnmatched.PARENTS in keep_unmatched:
            self.table = KeyedTable(table.spark, table.path, [*table.key, _LONE_PARENT])

    def read(self) -> DataFrame:
        return self.table.read().drop(_LONE_PARENT)

    def _compute(self, inputs: Sequence[DataFrame]) -> DataFrame:
        parents, children = inputs
        result = self._joined(parents, children)
        if KeepUnmatched.PARENTS in self._partnerless:
            result = result.unionByName(
                self._childless(parents, children), allowMissingColumns=True
            )
        return result

    def _update(self, changes: Sequence[ChangeSet], positions: Positions) -> None:
        parent, child = changes
        parent_keys = parent.retired_keys.union(
            parent.new_rows().select(self._parent_key)
        )
        changed_parents = aggregate_by_key(
            parent_keys.toDF(self._reference), [self._reference]
        )
        affected_children = child.all_rows().join(
            changed_parents, self._reference, "left_semi"
        )
        new_children = child.new_rows().join(
            changed_parents, self._reference, "left_anti"
        )
        stale_by_side = {
            "parent": self._needed(affected_children),
            "child": self._needed(new_children),
        }
        stale = materialize(union_with_label("_changed", stale_by_side), "stale")
        keys = child.retired_keys.union(
            stale.where("_changed = 'parent'").select(*self._child_key)
        )
        result = self._joined(parent.all_rows(), stale)
        if KeepUnmatched.PARENTS in self._partnerless:
            foreign_keys = (
                child.old_rows().union(child.new_rows()).select(self._reference)
            )
            affected_keys = materialize(
                parent_keys.union(foreign_keys).distinct(), "affected"
            )
            parents = parent.source.read_keys(affected_keys, parent.new_version)
            unmatched = self._childless(parents, child.all_rows())
            result = result.unionByName(unmatched, allowMissingColumns=True)
            keys = keys.unionByName(
                self._as_lone(affected_keys), allowMissingColumns=True
            )
        self.table.replace_keys(keys, result, positions=positions)

    def _joined(self, parents: DataFrame, children: DataFrame) -> DataFrame:
        how = "left" if KeepUnmatched.CHILDREN in self._partnerless else "inner"
        parents = self._needed(parents).withColumn(
            self._reference, col(self._parent_key)
        )
        joined = skew_join(self._needed(children), parents, self._reference, how=how)
        return joined.select(*self._columns)

    def _childless(self, parents: DataFrame, children: DataFrame) -> DataFrame:
        referenced_keys = aggregate_by_key(children, [self._reference]).toDF(
            self._parent_key
        )
        unmatched = self._as_lone(
            parents.join(referenced_keys, self._parent_key, "left_anti")
        )
        return unmatched.select(
            _LONE_PARENT, *(name for name in unmatched.columns if name in self._columns)
        )

    def _as_lone(self, parents: DataFrame) -> DataFrame:
        # Wrap the key in a struct so a null key differs from the null that joined rows have here.
        return parents.withColumn(_LONE_PARENT, struct(self._parent_key))

    def _needed(self, df: DataFrame) -> DataFrame:
        required_columns = (*self._columns, self._reference, self._parent_key)
        return df.select(*(name for name in df.columns if name in required_columns))


class MaterializedIntervals(DerivedTable):
    """Validity intervals (SCD Type 2) over versions that may be inserted, updated or deleted.

    Both tables are keyed by version. For each ``key``, only intervals from its earliest change
    onward are rewritten, considering both the old and the new start of each changed version.
    """

    def __init__(
        self, table: KeyedTable, versions: KeyedTable | DerivedTable, key: str
    ):
        super().__init__(table, versions)
        self._key = key

    def _compute(self, inputs: Sequence[DataFrame]) -> DataFrame:
        return add_validity_intervals(*inputs, self._key)

    def _update(self, changes: Sequence[ChangeSet], positions: Positions) -> None:
        (change,) = changes
        changed = change.old_rows().union(change.new_rows())
        affected = materialize(
            get_affected_versions(self.table.read(), changed, self._key), "reopened"
        )
        remaining = affected.join(change.retired_keys, self.table.key, "left_anti")
        intervals = self._compute([remaining.unionByName(change.new_rows())])
        self.table.replace_keys(affected, intervals, positions=positions)


class MaterializedAggregate(DerivedTable):
    """Aggregates of a source ``column`` per table key, supporting inserts, updates and deletes.

    Each row has row_count, plus value_count, value_sum, value_avg, value_min and value_max over the
    non-null values. A maximum cannot be retracted by subtraction, so the table also stores value
    counts per group. An update rewrites only the changed values' counts and their group aggregates.
    """

    def __init__(
        self, table: KeyedTable, source: KeyedTable | DerivedTable, column: str
    ):
        self._group, self._column = table.key, column
        state_table = KeyedTable(
            table.spark, table.path, [*table.key, "value", _IS_FIGURES]
        )
        super().__init__(state_table, source)

    def read(self) -> DataFrame:
        return self.table.read().where(_IS_FIGURES).drop("value", "copies", _IS_FIGURES)

    def _compute(self, inputs: Sequence[DataFrame]) -> DataFrame:
        counts = self._net(self._signed(*inputs, 1))
        return self._entries(counts, self._figures(counts))

    def _update(self, changes: Sequence[ChangeSet], positions: Positions) -> None:
        (change,) = changes
        signed = self._signed(change.new_rows(), 1).union(
            self._signed(change.old_rows(), -1)
        )
        delta = materialize(self._net(signed), "difference")
        group_key = struct(*self._group).alias("_group")
        stored = (
            self.table.read().where(~col(_IS_FIGURES)).select(*delta.columns, group_key)
        )
        stored = stored.join(delta.select(group_key).distinct(), "_group", "left_semi")
        combined = union_with_label(
            "_part", {"stored": stored.drop("_group"), "change": delta}
        )
        counts = self._net(
            combined, bool_or(col("_part") == "change").alias("_changed")
        )
        updates = self._entries(
            counts.where("_changed").drop("_changed"), self._figures(counts)
        )
        keys = self._entries(delta, delta.select(*self._group))
        self.table.replace_keys(keys, updates, positions=positions)

    def _signed(self, df: DataFrame, sign: int) -> DataFrame:
        value = col(self._column).alias("value")
        return df.select(*self._group, value, lit(sign).alias("copies"))

    def _net(self, counts: DataFrame, *extra_aggs: Column) -> DataFrame:
        totals = counts.groupBy(*self._group, "value").agg(
            F.sum("copies").alias("copies"), *extra_aggs
        )
        return totals.where("copies != 0")

    def _figures(self, counts: DataFrame) -> DataFrame:
        aggregates = counts.groupBy(*self._group).agg(
            expr("sum(copies) AS row_count"),
            expr("sum(if(value IS NULL, 0, copies)) AS value_count"),
            expr("sum(value * copies) AS value_sum"),
            expr("min(value) AS value_min"),
            expr("max(value) AS value_max"),
        )
        return aggregates.selectExpr(
            "*", "try_divide(double(value_sum), value_count) AS value_avg"
        )

    def _entries(self, counts: DataFrame, aggregates: DataFrame) -> DataFrame:
        return counts.withColumn(_IS_FIGURES, lit(False)).unionByName(
            aggregates.withColumn(_IS_FIGURES, lit(True)), allowMissingColumns=True
        )


def _get_change_set(
    source: KeyedTable, committed: Positions, latest: Positions
) -> ChangeSet | None:
    """Return the source's change set, or ``None`` if key-level changes are unavailable."""
    if source.name not in committed:
        return None
    versions = committed[source.name], latest[source.name]
    keys = source.retired_keys(*versions)
    return None if keys is None else ChangeSet(source, *versions, keys)

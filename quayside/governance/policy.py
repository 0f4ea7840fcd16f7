"""Role-based access policies: row-level security, column masking and write permissions.

A policy produces a DataFrame per role. It does not restrict direct access to the underlying files.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from quayside.frames import column, union_with_label
from quayside.governance.masks import Mask
from quayside.operators.merge import validate_assignment_columns
from quayside.operators.statements import delete_where, update_where
from quayside.tables.keyed_table import KeyedTable
from quayside.tables.table import Table

# Maps a role to its row visibility predicate. A null result hides the row.
RowFilter = Callable[[str], Column]


def show_rows(condition: str) -> RowFilter:
    """Show only the rows that match a SQL condition."""
    return lambda role: expr(condition)


def hide_rows(condition: str) -> RowFilter:
    """Hide the rows that match a SQL condition; rows where it is null remain visible."""
    return lambda role: expr(f"({condition}) IS NOT TRUE")


@dataclass(frozen=True)
class MappedAccessFilter:
    """A row filter that shows rows whose ``code_column`` maps to an access class the role has.

    ``classes`` holds code and access_class; ``grants`` holds role_name and access_class. Both are
    read on every call. Spark runs the check as a semi join, so duplicate grants do not duplicate rows.
    """

    code_column: str
    classes: Table
    grants: Table

    def __call__(self, role: str) -> Column:
        role_grants_df = self.grants.read().where(col("role_name") == role)
        allowed_codes_df = (
            self.classes.read()
            .join(role_grants_df, "access_class", "left_semi")
            .select("code")
        )
        return column(self.code_column).isin(allowed_codes_df)


@dataclass(frozen=True, kw_only=True)
class Policy:
    """A row filter and column masks that apply to every role not listed in ``exempt``."""

    exempt: Collection[str] = ()
    rows: RowFilter | None = None
    masks: Mapping[str, Mask] = field(default_factory=dict)

    def __post_init__(self):
        if isinstance(self.exempt, str):
            raise TypeError("exempt takes a collection of roles, not one name")

    def view(self, df: DataFrame, role: str) -> DataFrame:
        """Return ``df`` as ``role`` sees it: filtered on unmasked values, then masked."""
        validate_assignment_columns(df, self.masks)
        if role in self.exempt:
            return df
        masked_columns = {
            name: mask(column(name)).cast(df.schema[name].dataType)
            for name, mask in self.masks.items()
        }
        return df.where(self._visible(role)).withColumns(masked_columns)

    def views(self, df: DataFrame, roles: Collection[str]) -> DataFrame:
        """Union the views of several roles, labelled by role_name, for auditing the policy."""
        return union_with_label(
            "role_name", {role: self.view(df, role) for role in roles}
        )

    def update(
        self,
        table: KeyedTable,
        role: str,
        condition: Column,
        assignments: Mapping[str, Column],
    ) -> int:
        """Update rows visible to ``role`` that match ``condition``; return the affected count."""
        return update_where(table, self._writable(role) & condition, assignments)

    def delete(self, table: KeyedTable, role: str, condition: Column) -> int:
        """Delete rows visible to ``role`` that match ``condition``; return the affected count."""
        return delete_where(table, self._writable(role) & condition)

    def _visible(self, role: str) -> Column:
        return (
            lit(True) if self.rows is None or role in self.exempt else self.rows(role)
        )

    def _writable(self, role: str) -> Column:
        # DML statements read unmasked values, so they could be used to copy or infer masked data.
        if self.masks and role not in self.exempt:
            raise PermissionError(
                f"role {role} sees masked columns and cannot change the table"
            )
        return self._visible(role)

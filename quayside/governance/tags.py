"""Tags on databases, schemas, tables and columns, and tag-based masking policies.

An object is identified by its path: ``(database, schema, table, column)`` or a prefix of it.
A column inherits tags from its ancestors, and the most specific assignment takes precedence.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, get, lit, max_by, size
from pyspark.sql.types import DataType, StructType

from quayside.frames import create_local_df
from quayside.governance.masks import NULL_MASK, Mask
from quayside.governance.policy import Policy, RowFilter
from quayside.operators.merge import Insert
from quayside.operators.statements import delete_where, merge_into
from quayside.tables.keyed_table import KeyedTable

ObjectPath = Sequence[str]

LEVELS = ("database", "schema", "table", "column")

_ASSIGNMENTS_SCHEMA = "object_path array<string>, tag_name string, tag_value string"
_COLUMN_PATH_SCHEMA = "column_path array<string>"


def list_column_paths(
    spark: SparkSession, tables: Mapping[ObjectPath, DataFrame]
) -> DataFrame:
    """Return the column_path of every column of the tables at the given paths."""
    paths = [([*path, name],) for path, df in tables.items() for name in df.columns]
    return create_local_df(spark, paths, _COLUMN_PATH_SCHEMA)


class TagStore:
    """Stores tag assignments (object_path, tag_name, tag_value) in a table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._table = KeyedTable(spark, path, ["object_path", "tag_name"])
        self._table.create(StructType.fromDDL(_ASSIGNMENTS_SCHEMA))

    def assignments(self) -> DataFrame:
        return self._table.read()

    def assign(self, assignments: Iterable[tuple[ObjectPath, str, str]]) -> None:
        """Upsert tags given as (path, name, value), overwriting any existing value."""
        values_by_key = {
            (tuple(path), name): value for path, name, value in assignments
        }
        rows = [
            (list(path), name, value) for (path, name), value in values_by_key.items()
        ]
        updates_df = create_local_df(self.spark, rows, _ASSIGNMENTS_SCHEMA)
        self._table.replace_keys(updates_df, updates_df)

    def add_missing(self, assignments_df: DataFrame) -> None:
        """Insert computed assignments, skipping those where the object already has the tag."""
        merge_into(self._table, assignments_df, [Insert()])

    def remove(self, path: ObjectPath, tag_name: str) -> None:
        condition = (col("object_path") == lit(list(path))) & (
            col("tag_name") == tag_name
        )
        delete_where(self._table, condition)

    def effective(self, columns_df: DataFrame) -> DataFrame:
        """Return column_path, tag_name, tag_value and assigned_at for :func:`list_column_paths`."""
        prefixes_expr = "explode(transform(column_path, (part, place) -> slice(column_path, 1, place + 1)))"
        depth = size("object_path")
        return (
            columns_df.selectExpr("column_path", f"{prefixes_expr} AS object_path")
            .join(self.assignments(), "object_path")
            .groupBy("column_path", "tag_name")
            .agg(
                max_by("tag_value", depth).alias("tag_value"),
                element_at(lit(list(LEVELS)), F.max(depth)).alias("assigned_at"),
            )
        )

    def search(
        self,
        columns_df: DataFrame,
        tag_name: str | None = None,
        tag_value: str | None = None,
        under: ObjectPath = (),
    ) -> DataFrame:
        """Return the :meth:`effective` tags, optionally filtered by name, value and path prefix."""
        for index, part in enumerate(under):
            columns_df = columns_df.where(get("column_path", index) == part)
        tags_df = self.effective(columns_df)
        for column_name, filter_value in (
            ("tag_name", tag_name),
            ("tag_value", tag_value),
        ):
            if filter_value is not None:
                tags_df = tags_df.where(col(column_name) == filter_value)
        return tags_df


def hide_tagged_table(
    store: TagStore, path: ObjectPath, tag_name: str, tag_value: str
) -> RowFilter:
    """Return a row filter that hides all rows while the table has or inherits the given tag."""

    def is_visible(role: str) -> Column:
        table_path_df = create_local_df(
            store.spark, [(list(path),)], _COLUMN_PATH_SCHEMA
        )
        return lit(store.search(table_path_df, tag_name, tag_value).isEmpty())

    return is_visible


@dataclass(frozen=True)
class TagMaskingPolicy:
    """Masks every column on which a tag has a given value, with one mask per data type.

    A tagged column is set to null if no mask is configured for its type.
    """

    tag_name: str
    tag_value: str
    masks: Mapping[type[DataType], Mask]
    exempt: Collection[str] = ()

    def policy(self, store: TagStore, path: ObjectPath, df: DataFrame) -> Policy:
        """Build the policy for the table at ``path`` from the currently stored tags."""
        columns_df = list_column_paths(store.spark, {tuple(path): df})
        tagged_rows = (
            store.search(columns_df, self.tag_name, self.tag_value)
            .select("column_path")
            .collect()
        )
        column_names = [row.column_path[-1] for row in tagged_rows]
        masks = {
            name: self._mask_for(df.schema[name].dataType) for name in column_names
        }
        return Policy(exempt=self.exempt, masks=masks)

    def report(self, tags_df: DataFrame) -> DataFrame:
        """Add is_masked to effective tags, flagging those that cause the column to be masked."""
        has_value = col("tag_value").eqNullSafe(self.tag_value)
        return tags_df.withColumn(
            "is_masked", (col("tag_name") == self.tag_name) & has_value
        )

    def _mask_for(self, data_type: DataType) -> Mask:
        matches = (
            mask
            for type_cls, mask in self.masks.items()
            if isinstance(data_type, type_cls)
        )
        return next(matches, NULL_MASK)

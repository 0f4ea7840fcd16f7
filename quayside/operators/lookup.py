"""A persisted inverted index from values to data files, used to prune files during searches."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, col, explode, lit, regexp_extract_all

from quayside.operators.ordering import range_partition_and_sort
from quayside.tables.table import Table, file_of_row

NGRAM_LENGTH = 3

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchResult:
    rows: DataFrame
    files_read: int
    files_total: int


@dataclass(frozen=True)
class FileLookupIndex:
    """A file-level index on ``table``, stored in the ``entries`` table.

    ``equality`` columns are indexed by full value and ``substring`` columns by trigram. Searches
    always return the same rows as a full scan.
    """

    table: Table
    entries: Table
    equality: Sequence[str] = ()
    substring: Sequence[str] = ()

    def refresh(self) -> None:
        """Update the index incrementally, reading only the files written since the last refresh."""
        indexed_version = self.entries.positions().get(self.table.name, 0)
        current_version = self.table.version().number
        if indexed_version == current_version:
            return
        new_rows_df = self.table.read_new_since(indexed_version, current_version)
        entry_dfs = [
            *(
                _build_index_entries(new_rows_df, name, col(name).cast("string"))
                for name in self.equality
            ),
            *(
                _build_index_entries(
                    new_rows_df, _ngram_kind(name), explode(_extract_ngrams(name))
                )
                for name in self.substring
            ),
        ]
        # Range partitioning lets Parquet statistics skip most files of the index table itself.
        entries_df = reduce(DataFrame.union, entry_dfs).distinct()
        entries_df = range_partition_and_sort(
            entries_df, entries_df.columns, unique=True
        )
        self.entries.append(entries_df, positions={self.table.name: current_version})

    def equal_to(self, column: str, values: Collection[object]) -> SearchResult:
        """Find the rows where ``column`` equals any of ``values``."""
        if column not in self.equality:
            raise ValueError(f"{column} has no lookup entries for equality")
        data_type = self.table.read().schema[column].dataType
        typed_values = [lit(value).cast(data_type) for value in values]
        matches_term = col("term").isin(
            [value.cast("string") for value in typed_values]
        )
        candidate_files_df = (
            self._entries_of(column).where(matches_term).select("file").distinct()
        )
        return self._search(candidate_files_df, col(column).isin(typed_values))

    def containing(self, column: str, text: str) -> SearchResult:
        """Find the rows where ``column`` contains ``text``."""
        if column not in self.substring:
            raise ValueError(f"{column} has no lookup entries for substrings")
        entries_df = self._entries_of(_ngram_kind(column))
        ngrams = {
            text[start : start + NGRAM_LENGTH]
            for start in range(len(text) - NGRAM_LENGTH + 1)
        }
        if ngrams:
            match_counts_df = (
                entries_df.where(col("term").isin(*ngrams))
                .distinct()
                .groupBy("file")
                .count()
            )
            candidate_files_df = match_counts_df.where(
                col("count") == len(ngrams)
            ).select("file")
        else:
            candidate_files_df = (
                entries_df.where(col("term").startswith(text)).select("file").distinct()
            )
        return self._search(candidate_files_df, col(column).contains(text))

    def _entries_of(self, kind: str) -> DataFrame:
        self.refresh()
        return self.entries.read().where(col("kind") == kind)

    def _search(self, candidate_files_df: DataFrame, condition: Column) -> SearchResult:
        candidate_files = {row.file for row in candidate_files_df.collect()}
        active_files = self.table.files()
        files_to_read = [file for file in active_files if file in candidate_files]
        _log.info(
            "a search of %s reads %d of %d files",
            self.table.name,
            len(files_to_read),
            len(active_files),
        )
        return SearchResult(
            self.table.read_files(files_to_read).where(condition),
            len(files_to_read),
            len(active_files),
        )


def _ngram_kind(column: str) -> str:
    return f"{column} grams"


def _extract_ngrams(column: str) -> Column:
    """Extract the distinct n-grams, including the shorter trailing ones, in a single pass."""
    return array_distinct(
        regexp_extract_all(column, lit(f"(?s)(?=(.{{0,{NGRAM_LENGTH}}}))"))
    )


def _build_index_entries(df: DataFrame, kind: str, term: Column) -> DataFrame:
    entries_df = df.select(lit(kind), term, file_of_row()).toDF("kind", "term", "file")
    return entries_df.where("term IS NOT NULL")

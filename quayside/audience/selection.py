"""Define an audience, compute its size and export its profiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, explode, expr, lit

from quayside.audience.memberships import to_membership_counts
from quayside.frames import create_local_df
from quayside.operators.grouping import aggregate_by_key
from quayside.operators.paging import get_page_by_offset, paginate
from quayside.tables.table import Table

WHOLE_AUDIENCE = "ALL"


@dataclass(frozen=True)
class Audience:
    """The people in any of ``segments`` between ``first_day`` and ``last_day``, inclusive.

    Each person must also have a profile row that matches ``profile_filter``.
    """

    segments: Sequence[str]
    first_day: date
    last_day: date
    profile_filter: Column | str = "true"

    def size(self, membership_counts: DataFrame, profiles: DataFrame) -> DataFrame:
        """Count memberships and distinct people for each segment and for ``WHOLE_AUDIENCE``.

        A membership counts once per matching profile row. Both sides are pre-aggregated to avoid
        join fan-out.
        """
        grouped_members = self._chosen(membership_counts).groupBy(
            "person_id", "segment"
        )
        profile_counts_df = (
            profiles.where(self.profile_filter).groupBy("person_id").count()
        )
        joined_df = grouped_members.agg(F.sum("copies").alias("copies")).join(
            profile_counts_df, "person_id"
        )
        weighted_df = joined_df.select(
            explode(array("segment", lit(WHOLE_AUDIENCE))).alias("segment"),
            "person_id",
            expr("copies * count AS copies"),
        )
        zero_counts_df = create_local_df(
            membership_counts.sparkSession,
            [(segment, 0) for segment in (*self.segments, WHOLE_AUDIENCE)],
            "segment string, copies bigint",
        )
        by_segment = weighted_df.unionByName(
            zero_counts_df, allowMissingColumns=True
        ).groupBy("segment")
        return by_segment.agg(
            F.sum("copies").alias("memberships"),
            count_distinct("person_id").alias("people"),
        )

    def people(self, members: DataFrame, profiles: DataFrame) -> DataFrame:
        """Return the distinct person_id values in the audience."""
        member_ids_df = self._chosen(members).select("person_id").distinct()
        eligible_ids_df = (
            profiles.where(self.profile_filter).select("person_id").distinct()
        )
        return member_ids_df.join(eligible_ids_df, "person_id")

    def _chosen(self, members: DataFrame) -> DataFrame:
        in_range = col("event_date").between(self.first_day, self.last_day)
        return members.where(in_range & col("segment").isin(*self.segments))


class AudienceSize(NamedTuple):
    memberships: int
    people: int


@dataclass(frozen=True)
class AudienceService:
    """Serves audience queries, reading the latest version of ``members`` on each request."""

    members: Table
    profiles: DataFrame

    def count(self, audience: Audience) -> AudienceSize:
        sizes_df = audience.size(
            to_membership_counts(self._days_of(audience)), self.profiles
        )
        total_row = sizes_df.where(col("segment") == WHOLE_AUDIENCE).first()
        return AudienceSize(total_row.memberships, total_row.people)

    def export(self, audience: Audience) -> DataFrame:
        """Return all profile rows for the people in the audience."""
        return get_profiles(
            audience.people(self._days_of(audience), self.profiles), self.profiles
        )

    def _days_of(self, audience: Audience) -> DataFrame:
        partition_dates = map(date.fromisoformat, self.members.partitions())
        days = [
            day
            for day in partition_dates
            if audience.first_day <= day <= audience.last_day
        ]
        return self.members.read_partitions(days)


def get_profiles(people: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return all profile rows whose person_id is in ``people``, which may contain duplicates."""
    return profiles.join(
        aggregate_by_key(people, ["person_id"]), "person_id", "left_semi"
    )


def export_pages(
    people: DataFrame,
    profiles: DataFrame,
    columns: Sequence[str],
    page_size: int,
    page_no: int | None = None,
) -> DataFrame:
    """Paginate ``columns`` of :func:`get_profiles` in stable order: all pages, or ``page_no``."""
    export_df = get_profiles(people, profiles).select(*columns)
    if page_no is None:
        return paginate(export_df, columns, page_size)
    page_df = get_page_by_offset(
        export_df, columns, (page_no - 1) * page_size, page_size
    )
    return page_df.select(
        "row_no", lit(page_no).cast("bigint").alias("page_no"), *columns
    )

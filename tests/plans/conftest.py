"""Fixtures that run plans on two datasets: an unmodified one and a small, deliberately dirty one."""

import os
from pathlib import Path

import pytest

from tests.oracle import connect

# Table name -> (non-nullable columns, column to skew toward a single hot value).
DIRTY_DATA_SPECS = {
    "topic_feed": (["event_date", "loaded_at"], "email_hash"),
    "id_map": (["delivered_on"], None),
    "person_profiles": ([], "email_hash"),
    "ip_hashes": ([], "ip_address"),
    "pixel_feed": (["feed_id", "ingested_at"], "created_at"),
    "page_visits": ([], "cookie_sync_id"),
    "member_log": (
        [
            "row_id",
            "commit_seq",
            "commit_time",
            "change_action",
            "is_update",
            "member_id",
        ],
        "member_id",
    ),
    "patient_records": (["record_id"], "zip_code"),
    "query_history": (["query_id", "start_time"], "database_name"),
    "warehouse_metering": (["start_time"], "warehouse_name"),
    "warehouse_events": (["event_name", "event_time"], "event_time"),
    "staged_lines": (["file_path", "line_no", "line_text"], None),
    "staged_documents": (["file_path", "line_no", "line_text"], None),
    "staged_escaped": (["file_path", "line_no", "line_text"], None),
    "customer": (["c_custkey"], None),
    "orders": (["o_orderkey"], "o_custkey"),
    "lineitem": (["l_orderkey"], "l_orderkey"),
    "events": (["event_id"], None),
}
TABLES_WITHOUT_DUPLICATES = {
    "member_log",
    "patient_records",
    "query_history",
    "staged_lines",
    "staged_documents",
    "staged_escaped",
    "customer",
    "orders",
}


def write_dirty_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables, injecting nulls, duplicate rows and hot keys covering a third of the rows."""
    connection = connect(str(source_dir))
    for table, (non_null_cols, skewed_col) in DIRTY_DATA_SPECS.items():
        select_exprs = []
        for col_name in connection.table(table).columns:
            expr = col_name
            if col_name == skewed_col:
                expr = f"if(hash(place) % 3 = 0, (SELECT mode({col_name}) FROM {table}), {col_name})"
            if col_name not in non_null_cols:
                expr = f"if(hash(place || '{col_name}') % 12 = 0, NULL, {expr})"
            select_exprs.append(f"{expr} AS {col_name}")
        repeat_count = (
            1 if table in TABLES_WITHOUT_DUPLICATES else "if(place % 9 = 0, 2, 1)"
        )
        connection.execute(f"""
            COPY (
                SELECT {", ".join(select_exprs)}
                FROM (SELECT row_number() OVER () AS place, * FROM {table}), range({repeat_count})
            ) TO '{target_dir}/{table}.parquet'
        """)


@pytest.fixture(
    scope="session", params=[os.environ.get("TEST_SCALE", "sf0.01"), "rough"]
)
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param != "rough":
        return str(data_root / request.param)
    dirty_data_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(data_root / "sf0.001", dirty_data_dir)
    return str(dirty_data_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    with connect(data_dir) as connection:
        yield connection

"""Exports, migrations, and in-place queries on external files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    from_json,
    json_object_keys,
    sort_array,
)

from quayside.feeds.tabular import EMPLOYEES, TICKETS
from quayside.frames import read_table, union_with_label
from quayside.functions import parsing
from quayside.functions.paths import file_name
from quayside.loading.layout import Layout, text_fields
from quayside.loading.loader import Loader
from quayside.operators.profiling import profile_columns
from quayside.plans import fragments as sql
from quayside.plans.staging import create_feed_stage
from quayside.session import run_concurrently
from quayside.sources.backup import Backup
from quayside.sources.external import ExternalTable, FileView, FileInventory
from quayside.sources.formats import CSV
from quayside.sources.stage import Stage
from quayside.sources.unload import (
    BACKUP_CSV,
    GZIP_CSV,
    GZIP_JSON,
    ORC,
    PARQUET,
    ExportFormat,
    read_export,
    unload,
)
from quayside.tables.workspace import Workspace

MIGRATION_TABLE_FORMATS = {
    "person_profiles": GZIP_JSON,
    "pixel_feed": BACKUP_CSV,
    "ip_hashes": BACKUP_CSV,
}

_COMPANY_COLUMNS = ("person_id", "company_name", "company_description")


def account_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up three tables to compressed files, restore and verify them, and profile the copies.

    A restored table is published only if it matches its source row for row. Returns the counts and
    text length of each restored column, as an audit record of the migration.
    """
    workspace = Workspace(spark)

    def migrate_table(name: str) -> DataFrame:
        source_df = read_table(spark, data_dir, name)
        restored_table = workspace.table(name)
        backup = Backup.create(
            source_df, workspace.path(f"backup/{name}"), MIGRATION_TABLE_FORMATS[name]
        )
        backup.restore(restored_table, expected=source_df)
        return profile_columns(restored_table.read())

    return union_with_label(
        "table_name", run_concurrently(spark, migrate_table, MIGRATION_TABLE_FORMATS)
    )


ACCOUNT_MIGRATION_SQL = f"""
    SELECT
        table_name,
        column_name,
        count(*) AS row_count,
        count(*) - count(value) AS null_count,
        count(DISTINCT value) AS distinct_count,
        if(data_type = 'VARCHAR', coalesce(sum(length(value)), 0)::BIGINT, NULL) AS text_length
    FROM ({sql.cells(*MIGRATION_TABLE_FORMATS)})
    JOIN information_schema.columns USING (table_name, column_name)
    GROUP BY table_name, column_name, data_type
"""


def multiline_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export company descriptions as standard CSV and reload them, preserving embedded newlines.

    Other systems leave newlines unescaped inside quoted fields. These multiline records are
    reassembled without a single task having to read a whole file. The loaded table matches its
    source.
    """
    workspace = Workspace(spark)
    stage = Stage(spark, workspace.path("stage"))
    companies_table = workspace.table("companies")
    profiles_df = read_table(spark, data_dir, "person_profiles").select(
        *_COMPANY_COLUMNS
    )
    unload(profiles_df, stage.root, ExportFormat("csv", "none"))
    file_format = CSV.with_options(line_end="\n", null_tokens=("",), multiline=True)
    layout = Layout(text_fields(*_COMPANY_COLUMNS), exact_field_count=True)
    Loader(companies_table, file_format, layout).load(stage)
    return companies_table.read()


MULTILINE_CSV_LOAD_SQL = f"SELECT {', '.join(_COMPANY_COLUMNS)} FROM person_profiles"


def columnar_unload_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unload the line items as Parquet and ORC, reload five columns by name, and aggregate them.

    Returns aggregates per format, return flag and line status. They match across formats, which
    shows that either is suitable for data exchange.
    """
    workspace = Workspace(spark)
    line_items_df = read_table(spark, data_dir, "lineitem")
    projected_df = line_items_df.select(
        "l_orderkey", "l_returnflag", "l_linestatus", "l_quantity", "l_shipdate"
    )
    formats = {"parquet": PARQUET, "orc": ORC}

    def unload_and_reload(format_name: str) -> DataFrame:
        export_dir = workspace.path(f"export/{format_name}")
        unload(line_items_df, export_dir, formats[format_name])
        reloaded_df = read_export(
            spark, export_dir, formats[format_name], projected_df.schema
        )
        return workspace.store(f"lines_from_{format_name}", reloaded_df)

    return (
        union_with_label(
            "file_format", run_concurrently(spark, unload_and_reload, formats)
        )
        .groupBy("file_format", "l_returnflag", "l_linestatus")
        .agg(
            count("*").alias("row_count"),
            count_distinct("l_orderkey").alias("order_count"),
            F.sum("l_quantity").alias("total_quantity"),
            F.min("l_shipdate").alias("first_ship"),
            F.max("l_shipdate").alias("last_ship"),
        )
    )


COLUMNAR_UNLOAD_RELOAD_SQL = """
    SELECT
        unnest(['parquet', 'orc']) AS file_format,
        l_returnflag,
        l_linestatus,
        count(*) AS row_count,
        count(DISTINCT l_orderkey) AS order_count,
        sum(l_quantity) AS total_quantity,
        min(l_shipdate) AS first_ship,
        max(l_shipdate) AS last_ship
    FROM lineitem
    GROUP BY l_returnflag, l_linestatus
"""


def customer_json_unload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unload one JSON object per customer with an array of order keys, and read them back.

    The output is structured for import into a document store. Null fields are omitted, and
    member_names lists the keys present in each object.
    """
    order_keys_df = (
        read_table(spark, data_dir, "orders")
        .groupBy(col("o_custkey").alias("c_custkey"))
        .agg(sort_array(collect_list("o_orderkey")).alias("order_keys"))
    )
    customers_df = (
        read_table(spark, data_dir, "customer")
        .join(order_keys_df, "c_custkey", "left")
        .selectExpr(
            "c_custkey",
            "c_name",
            "c_mktsegment",
            "nvl(order_keys, array()) AS order_keys",
        )
    )
    export_dir = Workspace(spark).path("customers")
    # Rebalance because gzip is not splittable and the arrays make rows far larger than the input.
    unload(customers_df.hint("rebalance"), export_dir, GZIP_JSON)
    parsed_df = spark.read.text(export_dir).select(
        from_json("value", customers_df.schema).alias("customer"),
        sort_array(json_object_keys("value")).alias("member_names"),
    )
    return parsed_df.select("customer.*", "member_names")


CUSTOMER_JSON_UNLOAD_SQL = """
    SELECT
        c_custkey,
        c_name,
        c_mktsegment,
        coalesce(list(o_orderkey ORDER BY o_orderkey) FILTER (o_orderkey IS NOT NULL), [])
            AS order_keys,
        ['c_custkey']
            || if(c_mktsegment IS NULL, [], ['c_mktsegment'])
            || if(c_name IS NULL, [], ['c_name'])
            || ['order_keys'] AS member_names
    FROM customer LEFT JOIN orders ON o_custkey = c_custkey
    GROUP BY c_custkey, c_name, c_mktsegment
"""


def stage_view_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders per customer through a view over CSV files that picks up later unloads.

    The files are queried in place and joined to the customer table, so no load step is needed.
    Customers without orders are kept, with a count of 0.
    """
    orders_df = read_table(spark, data_dir, "orders")
    export_dir = Workspace(spark).path("orders")
    is_early = "o_orderdate < TIMESTAMP_NTZ '1998-01-01'"
    unload(orders_df.where(is_early), f"{export_dir}/early")
    view = FileView(spark, export_dir, GZIP_CSV, orders_df.schema)
    unload(orders_df.where(f"({is_early}) IS NOT TRUE"), f"{export_dir}/later")
    totals_df = (
        view.read()
        .groupBy(col("o_custkey").alias("c_custkey"))
        .agg(
            count("*").alias("order_count"),
            F.sum("o_totalprice").alias("total_price"),
            F.max("o_orderdate").alias("last_order"),
        )
    )
    customers_df = read_table(spark, data_dir, "customer").select("c_custkey", "c_name")
    return customers_df.join(totals_df, "c_custkey", "left").fillna(0, ["order_count"])


STAGE_VIEW_JOIN_SQL = """
    SELECT
        c_custkey,
        c_name,
        count(o_orderkey) AS order_count,
        sum(o_totalprice) AS total_price,
        max(o_orderdate) AS last_order
    FROM customer LEFT JOIN orders ON o_custkey = c_custkey
    GROUP BY ALL
"""


def external_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recent tickets per delivery date and state, pruning older files from the scan.

    The files are exposed as an external table whose computed columns are null where a field cannot
    be parsed, so every record is counted.
    """
    workspace, stage = create_feed_stage(spark, data_dir, TICKETS)
    tickets_table = ExternalTable(
        stage,
        TICKETS.folder,
        TICKETS.file_format,
        field_count=len(TICKETS.layout.fields),
        computed={
            "registration_state": col("c3"),
            "issue_date": parsing.calendar_date(col("c5")),
        },
        inventory=FileInventory(workspace.table("ticket_files"), by_content=False),
    )
    tickets_table.refresh()
    return (
        tickets_table.read(files_where=col("delivered_on") >= date(2024, 2, 12))
        .groupBy("delivered_on", "registration_state")
        .agg(
            count("*").alias("tickets"),
            count("issue_date").alias("dated_tickets"),
            F.min("issue_date").alias("first_issue"),
            F.max("issue_date").alias("last_issue"),
        )
    )


EXTERNAL_TABLE_QUERY_SQL = f"""
    SELECT
        day AS delivered_on,
        f[3] AS registration_state,
        count(*) AS tickets,
        count(issue_date) AS dated_tickets,
        min(issue_date) AS first_issue,
        max(issue_date) AS last_issue
    FROM (SELECT *, {sql.day("f[5]")} AS issue_date FROM ({sql.csv_records_sql(TICKETS.folder)}))
    WHERE day >= '2024-02-12'
    GROUP BY ALL
"""


def stage_inventory_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new, updated and removed employee files between two uploads by checksum.

    Re-uploading a file changes its modification time but not necessarily its content. Returns each
    file name with its old and new size and MD5.
    """
    workspace, stage = create_feed_stage(spark, data_dir, EMPLOYEES)
    inventory = FileInventory(workspace.table("staff_files"))
    inventory.refresh(Stage(spark, f"{stage.root}/{EMPLOYEES.folder}dt=20240205"))
    changes_df = inventory.refresh(
        Stage(spark, f"{stage.root}/{EMPLOYEES.folder}dt=20240212")
    )
    return changes_df.select(file_name(col("file_path")).alias("file_name"), "*").drop(
        "file_path"
    )


STAGE_INVENTORY_DIFF_SQL = f"""
    WITH files AS (
        SELECT
            day,
            {sql.FILE_NAME} AS file_name,
            string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
        FROM ({sql.lines(EMPLOYEES.folder)})
        GROUP BY ALL
    )
    SELECT
        file_name,
        CASE
            WHEN earlier.content IS NULL THEN 'new'
            WHEN later.content IS NULL THEN 'removed'
            WHEN earlier.content = later.content THEN 'unchanged'
            ELSE 'updated'
        END AS status,
        strlen(earlier.content) AS old_size,
        strlen(later.content) AS new_size,
        md5(earlier.content) AS old_md5,
        md5(later.content) AS new_md5
    FROM (FROM files WHERE day = '2024-02-05') AS earlier
    FULL JOIN (FROM files WHERE day = '2024-02-12') AS later USING (file_name)
"""

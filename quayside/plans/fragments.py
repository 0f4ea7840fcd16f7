"""DuckDB SQL fragments shared by the queries of several plans."""

from __future__ import annotations

from collections.abc import Iterable

FILE_NAME = "regexp_extract(file_path, '[^/]*$')"

MEMBERSHIPS = """
    SELECT event_date, topic AS segment, unnest(person_ids) AS person_id
    FROM topic_feed JOIN id_map USING (email_hash)
"""

MEMBER_VERSIONS = """
    SELECT
        *,
        commit_time AS record_start_time,
        lead(commit_time) OVER (PARTITION BY member_id ORDER BY commit_time, commit_seq, row_id)
            AS record_end_time
    FROM member_log
    WHERE change_action = 'INSERT'
"""


def live_members_sql(predicate: str = "true") -> str:
    """Select each row's latest log record matching the predicate, if that record is an insert."""
    return f"""
        FROM member_log
        WHERE {predicate}
        QUALIFY change_action = 'INSERT' AND 1 = row_number() OVER (
            PARTITION BY row_id ORDER BY commit_seq DESC, change_action DESC
        )
    """


def cells(*tables: str) -> str:
    """Unpivot the tables into table_name, column_name and a string value, including nulls."""
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, column_name, value
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
        """ for table in tables)


def lines(folder: str) -> str:
    """Select all staged lines under a folder, with their delivery date as ``day``."""
    return f"""
        SELECT *, try_strptime(regexp_extract(file_path, '/dt=([0-9]+)/', 1), '%Y%m%d')::DATE AS day
        FROM staged_lines WHERE starts_with(file_path, '{folder}')
    """


def records(folder: str, header: bool = False) -> str:
    return f"SELECT * FROM ({lines(folder)}) WHERE line_text != '' AND line_no > {header:d}"


def csv_records_sql(folder: str, header: bool = True) -> str:
    """Select comma-separated records, with their fields parsed into the list ``f``."""
    return f"""
        SELECT *, list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: CASE
                WHEN field IN ('', 'NULL', 'null') THEN NULL
                WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"')
                ELSE field
            END
        ) AS f
        FROM ({records(folder, header)})
    """


def export_records_sql(folder: str) -> str:
    """Select semicolon-separated records, with quotes kept in ``raw`` and stripped in ``f``."""
    return f"""
        SELECT *, list_transform(raw, lambda field: replace(field, '"', '')) AS f
        FROM (
            SELECT *, list_transform(
                string_split(line_text, ';'),
                lambda field: if(field IN ('', 'NULL', 'null', '"null"'), NULL, field)
            ) AS raw
            FROM ({records(folder, header=True)})
        )
    """


def json_records_sql(folder: str) -> str:
    """Select records with each line parsed into ``doc``, which is null for invalid JSON."""
    return f"SELECT *, try_cast(line_text AS JSON) AS doc FROM ({records(folder)})"


def json_objects_sql(folder: str) -> str:
    return f"SELECT * FROM ({json_records_sql(folder)}) WHERE json_type(doc) = 'OBJECT'"


def json_array_elements(expr: str) -> str:
    return f"if(json_type({expr}) = 'ARRAY', json_extract({expr}, '$[*]'), [])"


def alias_fields(names: Iterable[str]) -> str:
    return ", ".join(
        f"f[{index}] AS {name}" for index, name in enumerate(names, start=1)
    )


def parse_integer(expr: str) -> str:
    return (
        f"if(regexp_full_match({expr}, '-?[0-9]+'), try_cast({expr} AS BIGINT), NULL)"
    )


def number(expr: str, data_type: str = "DOUBLE") -> str:
    pattern = "-?[0-9]+([.][0-9]+)?"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {data_type}), NULL)"


def parse_iso_date(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS DATE), NULL)"


def day(expr: str) -> str:
    pattern = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
    us_date = f"try_strptime({expr}, '%m/%d/%Y')::DATE"
    return (
        f"if(regexp_full_match({expr}, '{pattern}'), {us_date}, {parse_iso_date(expr)})"
    )


def _extract_browser_time_part(expr: str, group: int) -> str:
    pattern = r"(?s)^\S+ ([A-Z][a-z]{2} \d\d \d{4} \d\d:\d\d:\d\d) GMT([+-]\d\d[0-5]\d)( \(.*\))?$"
    return f"regexp_extract({expr}, '{pattern}', {group})"


def browser_offset(expr: str) -> str:
    offset_hhmm = f"try_cast({_extract_browser_time_part(expr, 2)} AS INT)"
    return f"({offset_hhmm} // 100 * 60 + {offset_hhmm} % 100)"


def browser_time(expr: str) -> str:
    local_time = (
        f"try_strptime({_extract_browser_time_part(expr, 1)}, '%b %d %Y %H:%M:%S')"
    )
    offset = browser_offset(expr)
    return f"if(abs({offset}) <= 18 * 60, {local_time} - to_minutes({offset}), NULL)"


def readable(raw_expr: str, parsed_expr: str) -> str:
    return f"({raw_expr} IS NULL OR {parsed_expr} IS NOT NULL)"


def divide_and_round(numerator: str, denominator: str) -> str:
    """Divide integers in exact arithmetic, rounding half away from zero to two decimal places."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    hundredths = f"sign({dividend}) * sign({divisor}) * ((abs({dividend}) * 200 // abs({divisor}) + 1) // 2)"
    return f"(({hundredths})::DECIMAL(18,0) * 0.01)::DECIMAL(18,2)"


def tokens(expr: str) -> str:
    return f"list_filter(string_split({expr}, ','), lambda token: token != '')"

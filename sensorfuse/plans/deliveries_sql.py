"""DuckDB reference queries for the ``deliveries`` jobs, and SQL for parsing readings from raw CSV lines."""

from sensorfuse.schema import CSV_HEADER


def _parse_csv_fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN regexp_full_match(field, '"([^"]|"")*"')
                           THEN replace(field[2:-2], '""', '"') ELSE field END
    )"""


def as_integer(field: str, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS {sql_type}) END"


def as_decimal(field: str) -> str:
    pattern = r"NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS DOUBLE) END"


LINES = f"""(
    SELECT *, first(line_text) OVER (PARTITION BY sensor, file_name ORDER BY line_no) AS header,
           header = '{CSV_HEADER}' AS accepted,
           line_text <> header AND trim(line_text, ' ') <> '' AS filled,
           {_parse_csv_fields("line_text")} AS fields
    FROM csv_lines
)"""

CSV_QUARANTINE = f"""
SELECT sensor, file_name, line_no,
       CASE WHEN NOT accepted THEN 'bad_header'
            WHEN NOT filled THEN NULL
            WHEN len(fields) <> 10 THEN 'field_count'
            WHEN {" OR ".join(f"(fields[{n}] <> '' AND {as_integer(f'fields[{n}]')} IS NULL)" for n in (1, 2, 3))}
            THEN 'bad_integer'
            WHEN {" OR ".join(f"(fields[{n}] <> '' AND {as_decimal(f'fields[{n}]')} IS NULL)" for n in (4, 5, 6))}
            THEN 'bad_axis' END AS reason,
       line_text
FROM {LINES}
WHERE reason IS NOT NULL
"""

CSV_TYPE_INFERENCE = f"""
WITH lines AS {LINES},
named AS (
    SELECT sensor, file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
    FROM (SELECT DISTINCT sensor, file_name, fields FROM lines WHERE line_text = header)
), cells AS (
    SELECT sensor, file_name, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS cell
    FROM lines WHERE filled
)
SELECT sensor, file_name, column_no::INTEGER AS column_no, nullif(column_name, '') AS column_name,
       CASE WHEN count(cell) = 0 THEN 'string'
            WHEN count({as_integer("cell", "INTEGER")}) = count(cell) THEN 'int'
            WHEN count({as_integer("cell")}) = count(cell) THEN 'bigint'
            WHEN count({as_decimal("cell")}) = count(cell) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS filled_rows
FROM named LEFT JOIN cells USING (sensor, file_name, column_no)
GROUP BY sensor, file_name, column_no, column_name
"""

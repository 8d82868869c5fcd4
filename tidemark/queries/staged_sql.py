"""DuckDB reference SQL for the staged-file queries, run against the landing tables."""

from tidemark.queries.common_sql import (
    CURRENT_DAYS,
    CURRENT_EVENTS,
    CURRENT_MINUTES,
    HAS_PRICE,
    OHLCV,
    run_covers_date,
    format_ohlcv,
    iso_date,
    iso_time,
    epoch_to_local_time,
    number,
    resample_sql,
)

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^,\r\n]*)'
_OHLCV_COLUMNS = format_ohlcv("{0}")
_PARSED_OHLCV = ", ".join(
    f"{number(f'fields[{index}]')} AS {name}" for index, name in enumerate(OHLCV, 4)
)

# ``entries`` holds the latest entries with their validation results; ``records`` holds their CSV rows.
_STAGED_FILES = f"""
screened AS (
    SELECT *, {iso_date("run_folder")} AS run_date, CASE
        WHEN status <> 'success' OR symbol IS NULL THEN 'failed'
        WHEN file_path IS NULL OR content IS NULL THEN 'missing'
        WHEN NOT ends_with(file_path, '.csv') THEN 'not_csv'
        WHEN rtrim(split_part(content, chr(10), 1), chr(13)) IS DISTINCT FROM CASE dataset
            WHEN 'stock' THEN 'symbol,timestamp,datetime,open,high,low,close,volume,date'
            WHEN 'stock_event' THEN 'symbol,timestamp,datetime,event' END THEN 'bad_header'
        END AS unread
    FROM staged_files
    QUALIFY row_number() OVER (
        PARTITION BY dataset, run_folder, symbol ORDER BY entry_id DESC) = 1),
file_lines AS (
    SELECT entry_id, list_filter(
        regexp_extract_all(content, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*'), lambda line: line <> '')[2:] AS lines
    FROM screened WHERE unread IS NULL),
file_fields AS (
    SELECT entry_id, position, list_transform(
        regexp_extract_all(',' || line, ',({_CSV_FIELD_PATTERN})', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM (SELECT entry_id, generate_subscripts(lines, 1) AS position, unnest(lines) AS line
          FROM file_lines)),
records AS (
    SELECT entry_id, position, {iso_time("fields[3]")} AS time, {_PARSED_OHLCV},
           nullif(fields[4], '') AS text
    FROM file_fields),
entries AS (
    SELECT *, coalesce(unread, CASE WHEN records = 0 THEN 'empty'
                                    WHEN bad_records > 0 THEN 'bad_datetime'
                                    ELSE 'loadable' END) AS verdict
    FROM screened LEFT JOIN (
        SELECT entry_id, count(position) AS records, count(position) - count(time) AS bad_records
        FROM file_lines LEFT JOIN records USING (entry_id) GROUP BY ALL) USING (entry_id))"""


def _staged_load_ctes(dataset: str) -> str:
    """Build CTEs for loaded entries (``applied``) and their in-range records (``covered``).

    ``surviving`` holds the in-range records that no later run supersedes.
    """
    return f"""{_STAGED_FILES},
applied AS (
    SELECT entry_id, run_date, back_days, symbol FROM entries
    WHERE dataset = '{dataset}' AND verdict = 'loadable' AND run_date IS NOT NULL),
covered AS (
    SELECT *, time AS bar_time FROM applied e JOIN records USING (entry_id)
    WHERE {run_covers_date("time::DATE", "e")}
    QUALIFY row_number() OVER (PARTITION BY entry_id, time ORDER BY position DESC) = 1),
surviving AS (
    FROM covered c WHERE NOT EXISTS (
        FROM applied later WHERE later.symbol = c.symbol AND later.run_date > c.run_date
                             AND {run_covers_date("c.time::DATE", "later")}))"""


def _not_reloaded_predicate(date_expr: str) -> str:
    return f"NOT EXISTS (FROM applied e WHERE e.symbol = old.symbol AND {run_covers_date(date_expr, 'e')})"


STAGED_PRICE_LOAD = f"""
WITH {_staged_load_ctes("stock")}, {CURRENT_MINUTES}, {CURRENT_DAYS}
SELECT '1m' AS resolution, symbol, bar_time, {_OHLCV_COLUMNS} FROM surviving
UNION ALL {resample_sql("surviving", "('5m', 5), ('30m', 30), ('1d', 1440)")}
UNION ALL SELECT '1m', symbol, bar_time, {_OHLCV_COLUMNS} FROM current_minutes old
WHERE {_not_reloaded_predicate("old.bar_time::DATE")}
UNION ALL SELECT '1d', symbol, bar_date::TIMESTAMP, {_OHLCV_COLUMNS} FROM current_days old
WHERE {_not_reloaded_predicate("old.bar_date")}
"""

STAGED_FOLDER_LOAD = f"""
WITH {_staged_load_ctes("stock")} SELECT symbol, bar_time, {_OHLCV_COLUMNS}, run_date FROM surviving
"""

STAGED_EVENT_LOAD = f"""
WITH {_staged_load_ctes("stock_event")}, {CURRENT_EVENTS}
SELECT * FROM current_events old WHERE {_not_reloaded_predicate(epoch_to_local_time("old.event_epoch") + "::DATE")}
UNION ALL SELECT symbol, epoch(time)::BIGINT - 7 * 3600, time::DATE, text FROM surviving
"""

SCAN_STAGED_BARS = f"""
WITH {_STAGED_FILES}
SELECT run_folder, file_path, symbol, time AS bar_time, time::DATE AS bar_date, {_OHLCV_COLUMNS}
FROM entries JOIN records USING (entry_id) WHERE dataset = 'stock' AND verdict = 'loadable'
"""

QUARANTINE_STAGED_FILES = f"""
WITH {_STAGED_FILES}
SELECT entry_id, dataset, run_folder, symbol, verdict, records, bad_records,
       records = record_count AS count_matches
FROM entries
"""

LOAD_SUMMARY = f"""
WITH {_staged_load_ctes("stock")},
exported AS (
    SELECT e.run_date, resolution, e.entry_id, if(width = 1, count(time),
        count(DISTINCT time_bucket(to_minutes(width), time)) FILTER ({HAS_PRICE})) AS bars
    FROM entries e LEFT JOIN covered USING (entry_id),
         (VALUES ('1m', 1), ('5m', 5), ('30m', 30), ('1d', 1440)) AS widths(resolution, width)
    WHERE dataset = 'stock' AND e.run_date IS NOT NULL
    GROUP BY e.run_date, resolution, width, e.entry_id)
SELECT run_date, resolution, sum(bars)::BIGINT AS total_exported,
       count(*) FILTER (bars > 0) AS loaded_symbols, count(*) FILTER (bars = 0) AS skipped_symbols
FROM exported GROUP BY ALL
"""

STAGED_RUN_RETENTION = f"""
SELECT dataset, run_folder, count(*) AS entries_before,
       if({iso_date("run_folder")} < DATE '2026-06-13', 0, count(*)) AS entries_after
FROM staged_files GROUP BY dataset, run_folder
"""

# A round trip through files on storage must leave every event unchanged.
STAGED_EVENT_FOLDER_LOAD = STAGED_EVENT_LOAD

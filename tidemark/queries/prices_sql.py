"""DuckDB reference SQL for the price queries, run against the landing tables."""

from tidemark.queries.common_sql import (
    ACTIONS,
    CURRENT_DAYS,
    HAS_PRICE,
    RESPONSES,
    SESSION_MINUTES,
    DAILY_BARS_FROM_TICKS,
    contracts_cte,
    run_covers_date,
    format_ohlcv,
    factor,
    filled,
    resample_sql,
)

_OHLCV_COLUMNS = format_ohlcv("{0}")
_RUN_CONTRACTS = contracts_cte("SELECT run_date AS day FROM market_responses")
_IS_VALID_PRICE_RESPONSE = "feed = 'prices' AND sound AND items > 0"

# Bars from ``applied`` responses not superseded by a later one, keeping the last item per timestamp.
_LATEST_RUN_BARS = f"""
surviving AS (
    SELECT r.* EXCLUDE (run_date, back_days), i.position, i.time AS bar_time, {_OHLCV_COLUMNS}
    FROM applied r JOIN items i USING (response_id)
    WHERE {run_covers_date("i.time::DATE", "r")} AND NOT EXISTS (
        FROM applied later
        WHERE later.symbol = r.symbol AND {run_covers_date("i.time::DATE", "later")}
          AND (later.run_date, later.response_id) > (r.run_date, r.response_id))
    QUALIFY row_number() OVER (PARTITION BY response_id, i.time ORDER BY position DESC) = 1)"""

_GAP_FILLED_STOCK_BARS = f"""{RESPONSES},
applied AS (
    SELECT response_id, run_date, back_days, symbol, exchange
    FROM responses JOIN listings USING (symbol)
    WHERE {_IS_VALID_PRICE_RESPONSE} AND is_last AND resolution = '1m' AND market_type = 'base_stock'),
{_LATEST_RUN_BARS}, {filled("surviving")}"""

STOCK_PRICE_UPDATE = f"""
WITH {_GAP_FILLED_STOCK_BARS}
SELECT '1m' AS resolution, * EXCLUDE (is_gap) FROM filled
UNION ALL {resample_sql("filled", "('5m', 5), ('30m', 30), ('1d', 1440)")}
"""

WEEKLY_PRICE_UPDATE = f"""
WITH {_GAP_FILLED_STOCK_BARS} {resample_sql("filled", "('1w', 10080)")}
"""


def _coarse_update_sql(source_resolutions: str, target_widths: str) -> str:
    return f"""
WITH {RESPONSES.replace("market_responses", "coarse_responses")},
applied AS (
    SELECT response_id, run_date, back_days, symbol, exchange,
           rtrim(resolution, 'm')::INT AS width_sent
    FROM responses JOIN listings USING (symbol)
    WHERE {_IS_VALID_PRICE_RESPONSE} AND is_last AND resolution IN ({source_resolutions}) AND market_type = 'base_stock'),
{_LATEST_RUN_BARS}, {filled("surviving", "width_sent")} {resample_sql("filled", target_widths)}"""


COARSE_BASE_PRICE_UPDATE = f"""
FROM ({_coarse_update_sql("'5m'", "('5m', 5)")})
UNION ALL FROM ({_coarse_update_sql("'5m', '30m'", "('30m', 30), ('1d', 1440)")})
"""

FUTURES_PRICE_UPDATE = f"""
WITH {RESPONSES}, {_RUN_CONTRACTS},
applied AS (
    SELECT response_id, run_date, back_days, code AS symbol, exchange
    FROM responses r JOIN listings USING (symbol)
    JOIN contracts ON day = run_date AND alias = r.symbol
    WHERE {_IS_VALID_PRICE_RESPONSE} AND is_last AND resolution = '1m' AND market_type = 'derivative'),
{_LATEST_RUN_BARS}, {filled("surviving")}
SELECT '1m' AS resolution, * EXCLUDE (is_gap) FROM filled
UNION ALL {resample_sql("filled", "('1d', 1440)")}
"""

DAILY_PRICE_BACKFILL = f"""
WITH {RESPONSES}, {CURRENT_DAYS},
applied AS (
    SELECT response_id, run_date, back_days, symbol FROM responses
    WHERE {_IS_VALID_PRICE_RESPONSE} AND is_last AND resolution = '1d'),
{_LATEST_RUN_BARS},
winners AS (
    FROM surviving
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time::DATE ORDER BY position DESC) = 1)
SELECT *, false AS reloaded FROM current_days d
WHERE NOT EXISTS (FROM applied r WHERE r.symbol = d.symbol AND {run_covers_date("d.bar_date", "r")})
UNION ALL
SELECT symbol, bar_time::DATE, open, high, low, close, coalesce(volume, 0), true
FROM winners WHERE {HAS_PRICE}
"""

# Bars within each ``applied`` response's date range, keyed by response ID in place of the symbol.
_PER_RESPONSE_BARS = f"""
own_bars AS (
    SELECT response_id AS symbol, exchange, width_sent, i.position, i.time AS bar_time, {_OHLCV_COLUMNS}
    FROM applied r JOIN items i USING (response_id) WHERE sound AND {run_covers_date("i.time::DATE", "r")}
    QUALIFY row_number() OVER (PARTITION BY response_id, i.time ORDER BY position DESC) = 1)"""

PARTIAL_PRICE_RERUN = f"""
WITH {RESPONSES},
applied AS (
    SELECT *, 1 AS width_sent, NOT arg_min(sound, response_id) OVER entry AS retried
    FROM responses JOIN listings USING (symbol)
    WHERE feed = 'prices' AND resolution = '1m' AND market_type = 'base_stock'
      AND exchange IN ('hose_stock', 'hnx_stock', 'hnx_derivative', 'upcom_stock')
    WINDOW entry AS (PARTITION BY run_date, symbol)
    QUALIFY response_id = if(retried, max(response_id) OVER entry, min(response_id) OVER entry)),
{_PER_RESPONSE_BARS}, {filled("own_bars")},
yielded AS (
    SELECT symbol AS response_id, resolution AS target, count(*) AS bars, sum(volume) AS volume
    FROM (SELECT '1m' AS resolution, * EXCLUDE (is_gap) FROM filled
          UNION ALL {resample_sql("filled", "('5m', 5), ('30m', 30), ('1d', 1440)")})
    GROUP BY ALL)
SELECT run_date, symbol, target AS resolution, if(sound, 'success', 'failed') AS status, retried,
       coalesce(bars, 0) AS rows_loaded, coalesce(volume, 0) AS volume,
       coalesce(sum(bars) OVER run, 0)::BIGINT AS run_rows, count(bars) OVER run AS run_symbols,
       count(*) FILTER (NOT sound) OVER run AS run_failed
FROM (SELECT *, unnest(['1m', '5m', '30m', '1d']) AS target FROM applied)
LEFT JOIN yielded USING (response_id, target)
WINDOW run AS (PARTITION BY run_date, target)
"""


def _intraday_job_daily_bars_sql(table: str, source_resolutions: str) -> str:
    """Build SQL that left joins each applied response to its daily bars."""
    return f"""
    WITH {RESPONSES.replace("market_responses", table)},
    applied AS (
        SELECT *, try_cast(rtrim(resolution, 'm') AS INT) AS width_sent
        FROM responses JOIN listings USING (symbol)
        WHERE {_IS_VALID_PRICE_RESPONSE} AND is_last AND resolution IN ({source_resolutions}) AND market_type = 'base_stock'
          AND exchange IN ('hose_stock', 'hnx_stock', 'hnx_derivative', 'upcom_stock')),
    {_PER_RESPONSE_BARS}, {filled("own_bars", "width_sent")}
    SELECT run_date, back_days, r.symbol, bar_time::DATE AS bar_date, {_OHLCV_COLUMNS}
    FROM applied r LEFT JOIN ({resample_sql("filled", "('1d', 1440)")}) d ON d.symbol = response_id"""


_BACKFILL_DAILY_BARS = f"""
    WITH {RESPONSES},
    applied AS (
        SELECT *, NULL AS exchange, NULL AS width_sent FROM responses
        WHERE {_IS_VALID_PRICE_RESPONSE} AND is_last AND resolution = '1d'),
    {_PER_RESPONSE_BARS},
    winners AS (
        FROM own_bars
        QUALIFY row_number() OVER (PARTITION BY symbol, bar_time::DATE ORDER BY position DESC) = 1)
    SELECT run_date, back_days, r.symbol, bar_time::DATE AS bar_date, open, high, low, close,
           coalesce(volume, 0) AS volume
    FROM applied r LEFT JOIN winners d ON d.symbol = response_id AND {HAS_PRICE}"""

PRICE_WAREHOUSE_RUN = f"""
WITH {CURRENT_DAYS}, {ACTIONS}, {DAILY_BARS_FROM_TICKS},
loaded AS MATERIALIZED (
    SELECT *, 'daily_price_backfill' AS job, 1 AS turn FROM ({_BACKFILL_DAILY_BARS})
    UNION ALL SELECT *, 'coarse_base_price_update', 2
    FROM ({_intraday_job_daily_bars_sql("coarse_responses", "'5m', '30m'")})
    UNION ALL SELECT *, 'stock_price_update', 3
    FROM ({_intraday_job_daily_bars_sql("market_responses", "'1m'")})),
stored AS (
    SELECT *, {factor("b.bar_date")} AS factor
    FROM (FROM loaded UNION ALL BY NAME FROM current_days) b
    WHERE bar_date < '2026-06-23' AND NOT EXISTS (
        FROM loaded later WHERE later.symbol = b.symbol AND {run_covers_date("b.bar_date", "later")}
          AND (b.job IS NULL OR (later.run_date, later.turn) > (b.run_date, b.turn))))
SELECT symbol, bar_date, open * factor AS open, high * factor AS high, low * factor AS low,
       close * factor AS close, volume, false AS is_live, job, run_date
FROM stored
UNION ALL SELECT *, true, NULL, NULL FROM tick_days WHERE bar_date >= '2026-06-23'
"""

STREAM_PRICE_RELOAD = f"""
WITH {RESPONSES},
applied AS (
    SELECT response_id, run_date, back_days, symbol FROM responses
    WHERE {_IS_VALID_PRICE_RESPONSE} AND resolution = '1m'),
{_LATEST_RUN_BARS}
SELECT symbol, bar_time, {_OHLCV_COLUMNS}, response_id FROM surviving
"""

# The manifests without ``file_path`` and ``error``, which are free text.
STAGING_OUTCOMES = f"""
WITH {RESPONSES}, {_RUN_CONTRACTS}, {SESSION_MINUTES},
staged AS (
    SELECT run_date, r.symbol, coalesce(code, r.symbol) AS staged_symbol, CASE
        WHEN NOT sound THEN NULL
        WHEN resolution <> '1m' OR items = 0 THEN items
        ELSE (SELECT count(DISTINCT time::DATE) FROM items i WHERE i.response_id = r.response_id)
             * (SELECT nullif(count(*), 0) FROM session_minutes s WHERE s.exchange = l.exchange)
        END AS records
    FROM responses r LEFT JOIN listings l USING (symbol)
    LEFT JOIN contracts ON day = run_date AND alias = r.symbol
    WHERE feed = 'prices' AND is_last)
SELECT run_date, symbol, staged_symbol, if(records IS NULL, 'failed', 'success') AS status,
       coalesce(records, 0) AS record_count
FROM staged
"""

PARSE_PRICE_RESPONSES = f"""
WITH {RESPONSES}
SELECT response_id, position, symbol, epoch AS bar_epoch, time AS bar_time,
       time::DATE AS bar_date, {_OHLCV_COLUMNS}
FROM responses JOIN items USING (response_id) WHERE feed = 'prices' AND sound
"""

DOWNLOAD_SUMMARY = f"""
WITH {RESPONSES}
SELECT feed, run_date, count(DISTINCT symbol) AS total_symbols,
       count(*) FILTER (is_last AND sound) AS success_count,
       count(*) FILTER (is_last AND NOT sound) AS failed_count,
       count(*) FILTER (is_last AND sound AND items = 0) AS empty_count,
       coalesce(sum(items) FILTER (is_last AND sound), 0)::BIGINT AS record_count,
       count(DISTINCT symbol) FILTER (NOT is_last) AS retried_count
FROM responses GROUP BY ALL
"""

RESOLVE_SYMBOLS = f"""
WITH {_RUN_CONTRACTS},
asked AS (
    SELECT *, epoch(run_date + TIME '16:59:59')::BIGINT AS to_epoch
    FROM market_responses WHERE feed = 'prices'
    QUALIFY row_number() OVER (PARTITION BY run_date, symbol ORDER BY response_id DESC) = 1)
SELECT run_date, symbol, market_type,
       CASE market_type WHEN 'base_stock' THEN symbol WHEN 'derivative' THEN code END
           AS resolved_symbol,
       to_epoch - back_days::BIGINT * 86400 AS from_epoch, to_epoch
FROM asked LEFT JOIN listings USING (symbol)
LEFT JOIN contracts ON day = run_date AND alias = symbol
"""

FAILED_MINUTE_RESPONSES = f"""
WITH {RESPONSES} FROM responses WHERE feed = 'prices' AND resolution = '1m' AND NOT sound
"""

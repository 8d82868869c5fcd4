"""DuckDB reference SQL for the bar queries, run against the landing tables."""

from tidemark.queries.common_sql import (
    CURRENT_DAYS,
    CURRENT_MINUTES,
    SESSION_MINUTES,
    ohlcv_aggregates,
    format_ohlcv,
    filled,
    nan_to_null,
    resample_sql,
)

LATEST_MINUTE_BARS = f"WITH {CURRENT_MINUTES} SELECT * FROM current_minutes"

SORTED_MINUTE_BARS = f"""
WITH {CURRENT_MINUTES}
SELECT symbol, bar_time, bar_time::DATE AS bar_date, {format_ohlcv("{0}")}
FROM current_minutes ORDER BY symbol, bar_time
"""

FILL_SESSION_GAPS = f"""
WITH {CURRENT_MINUTES},
listed AS (FROM current_minutes JOIN listings USING (symbol)), {filled("listed")}
SELECT * FROM filled
"""

SESSION_COVERAGE = f"""
WITH {SESSION_MINUTES},
times AS (SELECT DISTINCT symbol, bar_time::DATE AS bar_date, bar_time FROM minute_bars),
days AS (SELECT symbol, bar_date, count(*) AS bars FROM times GROUP BY ALL),
slots AS (
    SELECT d.*, exchange, t.bar_time,
           count(t.bar_time) OVER (PARTITION BY d.symbol, d.bar_date ORDER BY minute) AS stretch
    FROM days d JOIN listings USING (symbol) JOIN session_minutes USING (exchange)
    LEFT JOIN times t ON t.symbol = d.symbol AND t.bar_time = d.bar_date + to_minutes(minute)),
stretches AS (
    SELECT symbol, bar_date, exchange, bars, stretch, count(*) AS slots, count(bar_time) AS present
    FROM slots GROUP BY ALL)
SELECT symbol, bar_date, exchange, sum(slots)::INT AS expected_minutes,
       sum(present)::INT AS present_minutes, (max(bars) - sum(present))::INT AS off_grid_bars,
       max(slots - present)::INT AS longest_gap
FROM stretches GROUP BY ALL
"""

_COARSER_RESOLUTIONS = """('3m', 3), ('5m', 5), ('15m', 15), ('30m', 30), ('1h', 60), ('2h', 120),
              ('1d', 1440), ('1w', 10080)"""
_HALF_HOUR_RESOLUTION = "('30m', 30)"

MULTI_RESOLUTION_BARS = (
    f"WITH {CURRENT_MINUTES} {resample_sql('current_minutes', _COARSER_RESOLUTIONS)}"
)

STREAM_BAR_ROLLUP = f"""
WITH {CURRENT_MINUTES}
SELECT * EXCLUDE (resolution) FROM ({resample_sql("current_minutes", _HALF_HOUR_RESOLUTION)})
"""

COMPACT_BAR_TABLES = f"""
WITH {CURRENT_MINUTES}, {CURRENT_DAYS},
everything AS (
    SELECT 'minute_bars' AS table_name, strftime(bar_time, '%Y%m%d') AS period, symbol, volume
    FROM current_minutes
    UNION ALL SELECT 'daily_bars', strftime(bar_date, '%Y'), symbol, volume FROM current_days
    UNION ALL SELECT 'minute_bars', strftime(bar_time, '%Y%m%d'), NULL, NULL FROM minute_bars
    UNION ALL SELECT 'daily_bars', strftime(bar_date, '%Y'), NULL, NULL FROM daily_bars)
SELECT table_name, period, count(*) - count(symbol) AS rows_before, count(symbol) AS rows_after,
       count(DISTINCT symbol) AS symbols, coalesce(sum(volume), 0) AS volume
FROM everything GROUP BY ALL
"""

DELETE_SYMBOL_DATES = """
SELECT symbol, bar_time::DATE AS bar_date, count(*) AS rows_before,
       count(*) FILTER (exchange IS DISTINCT FROM 'hose_stock'
                        OR bar_time::DATE NOT IN ('2026-06-15', '2026-06-16')) AS rows_after
FROM minute_bars LEFT JOIN listings USING (symbol) GROUP BY ALL
"""

BAR_REVISION_AUDIT = f"""
WITH fields AS (
    SELECT insert_seq, symbol, bar_date, unnest([{format_ohlcv("'{0}'")}]) AS field,
           unnest([{format_ohlcv(nan_to_null("{0}"))}]) AS new_value
    FROM daily_bars)
SELECT insert_seq, field, symbol, bar_date, lag(new_value) OVER versions AS old_value, new_value
FROM fields WINDOW versions AS (PARTITION BY symbol, bar_date, field ORDER BY insert_seq)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
"""

MISSING_TRADING_DAYS = """
WITH market AS (
    SELECT bar_date, row_number() OVER (ORDER BY bar_date) AS nth
    FROM (SELECT DISTINCT bar_date FROM daily_bars)),
spans AS (
    SELECT symbol, min(bar_date) AS since, max(bar_date) AS until FROM daily_bars GROUP BY ALL),
missed AS (
    SELECT symbol, bar_date, nth - row_number() OVER (PARTITION BY symbol ORDER BY nth) AS stretch
    FROM spans JOIN market ON bar_date BETWEEN since AND until
    ANTI JOIN daily_bars USING (symbol, bar_date))
SELECT symbol, min(bar_date) AS gap_start, max(bar_date) AS gap_end, count(*)::INT AS missing_days
FROM missed GROUP BY symbol, stretch
"""

RECONCILE_DAILY_BARS = f"""
WITH {CURRENT_MINUTES}, {CURRENT_DAYS},
m AS (SELECT symbol, bar_time::DATE AS bar_date, {ohlcv_aggregates("bar_time")}
      FROM current_minutes GROUP BY ALL),
d AS (FROM current_days WHERE bar_date IN (SELECT bar_date FROM m))
SELECT symbol, bar_date, m.close AS minute_close, d.close AS daily_close,
       m.volume AS minute_volume, d.volume AS daily_volume,
       CASE WHEN d.symbol IS NULL THEN 'no_daily'
            WHEN m.symbol IS NULL THEN 'no_minutes'
            WHEN m.close IS NULL OR d.close IS NULL THEN 'no_close'
            WHEN abs(m.close - d.close) > 0.000001 THEN 'close_differs'
            WHEN d.volume < m.volume THEN 'volume_short'
            ELSE 'ok' END AS verdict
FROM m FULL JOIN d USING (symbol, bar_date)
"""

_PERIOD_VOLUMES = ", ".join(
    f"sum(if(hour(bar_time) BETWEEN {start_hour} AND {end_hour}, volume, 0))"
    for start_hour, end_hour in ((0, 9), (10, 10), (11, 12), (13, 13), (14, 23))
)

VOLUME_BY_PERIOD = f"""
WITH {CURRENT_MINUTES}
SELECT symbol, {_PERIOD_VOLUMES} FROM current_minutes WHERE volume > 0 GROUP BY ALL
"""

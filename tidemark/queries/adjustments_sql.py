"""DuckDB reference SQL for the adjustment queries, run against the landing tables."""

from tidemark.queries.common_sql import (
    ACTIONS,
    ADJUSTED_CLOSES,
    CURRENT_DAYS,
    CURRENT_MINUTES,
    DAILY_BARS_WITH_FACTORS,
    HAS_PRICE,
    DAILY_BARS_FROM_TICKS,
    ohlcv_aggregates,
    factor,
)

_ADJUSTED_OHLCV = """open * factor AS open, high * factor AS high, low * factor AS low,
             close * factor AS close, volume"""

ACTION_RATES = f"""
WITH {ACTIONS}
SELECT symbol, ex_date, price AS adjust_price, rate AS adjust_rate, is_active,
       coalesce(rate > 0, false) AS is_valid
FROM actions
"""

ADJUSTMENT_RANGES = f"""
WITH {ACTIONS}
SELECT symbol,
       lag(ex_date, 1, DATE '1970-01-01') OVER (PARTITION BY symbol ORDER BY ex_date) AS min_date,
       ex_date - 1 AS max_date, rate AS base_adjust_rate,
       {factor("b.ex_date - 1")} AS adjust_cum_rate
FROM actions b WHERE rate > 0
"""

ADJUSTED_DAILY_HISTORY = f"""
WITH {DAILY_BARS_WITH_FACTORS}
SELECT symbol, bar_date, factor, open, open * factor AS adjusted_open,
       high, high * factor AS adjusted_high, low, low * factor AS adjusted_low,
       close, close * factor AS adjusted_close, volume
FROM factored_days
"""

HISTORY_PLUS_LIVE = f"""
WITH {DAILY_BARS_WITH_FACTORS}, {DAILY_BARS_FROM_TICKS}
SELECT symbol, bar_date, {_ADJUSTED_OHLCV}, false AS is_live
FROM factored_days WHERE bar_date < '2026-06-23'
UNION ALL SELECT *, true FROM tick_days WHERE bar_date >= '2026-06-23'
"""

ADJUSTED_MINUTE_BARS = f"""
WITH {CURRENT_MINUTES}, {ACTIONS},
factored AS (
    SELECT *, {factor("b.bar_time::DATE", "a.is_active AND a.ex_date <= '2026-06-23'")} AS factor
    FROM current_minutes b WHERE bar_time < '2026-06-24')
SELECT symbol, bar_time, factor, {_ADJUSTED_OHLCV} FROM factored
"""

ADJUSTED_WEEKLY_BARS = f"""
WITH {DAILY_BARS_WITH_FACTORS},
weeks AS (
    SELECT symbol, date_trunc('week', bar_date)::DATE AS week_start, {ohlcv_aggregates("bar_date")},
           count(*)::INT AS trading_days
    FROM (SELECT symbol, bar_date, {_ADJUSTED_OHLCV} FROM factored_days) GROUP BY ALL)
SELECT * FROM weeks WHERE {HAS_PRICE}
"""

ADJUSTMENT_REFRESH = f"""
WITH {CURRENT_DAYS}, {ACTIONS},
restated AS (
    SELECT *, {factor("b.bar_date", "a.ex_date <= '2026-05-29'")} AS old_factor,
           {factor("b.bar_date", "a.ex_date <= '2026-06-23'")} AS new_factor
    FROM current_days b WHERE EXISTS (
        FROM actions a WHERE a.symbol = b.symbol AND a.rate > 0 AND a.ex_date > b.bar_date
                         AND a.ex_date BETWEEN '2026-05-30' AND '2026-06-23'))
SELECT symbol, bar_date, old_factor, new_factor, close * new_factor AS adjusted_close FROM restated
"""

ADJUSTED_RETURNS = f"""
WITH {ADJUSTED_CLOSES},
grown AS (
    SELECT *, adjusted_close / lag(adjusted_close) OVER (PARTITION BY symbol ORDER BY bar_date)
                  AS growth
    FROM closes)
SELECT *,
       CASE WHEN count(*) OVER recent = 20 THEN avg(adjusted_close) OVER recent END AS average_20,
       CASE WHEN count(growth) OVER recent = 20 THEN stddev_samp(ln(growth)) OVER recent END
           AS volatility_20,
       adjusted_close / max(adjusted_close) OVER (PARTITION BY symbol ORDER BY bar_date)
           AS peak_ratio
FROM grown WINDOW recent AS (PARTITION BY symbol ORDER BY bar_date ROWS 19 PRECEDING)
"""

ADJUSTED_CLOSE_EMA = f"""
WITH {ADJUSTED_CLOSES},
histories AS (
    SELECT *, list(adjusted_close) OVER (PARTITION BY symbol ORDER BY bar_date) AS so_far
    FROM closes)
SELECT symbol, bar_date, adjusted_close,
       list_reduce(so_far, lambda ema, price: 2 / 13 * price + 11 / 13 * ema) AS ema_12,
       list_reduce(so_far, lambda ema, price: 2 / 27 * price + 25 / 27 * ema) AS ema_26
FROM histories
"""

ACTION_REFERENCE_CHECK = f"""
WITH {CURRENT_DAYS}, {ACTIONS}
SELECT a.symbol, ex_date, ref_price, bar_date AS prior_date, close AS prior_close,
       CASE WHEN close IS NULL THEN 'no_price'
            WHEN abs(ref_price - close) <= 0.000001 THEN 'ok' ELSE 'mismatch' END AS verdict
FROM actions a ASOF LEFT JOIN (FROM current_days WHERE close > 0) b
    ON a.symbol = b.symbol AND ex_date > bar_date
"""

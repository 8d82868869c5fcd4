"""DuckDB reference SQL for the tick queries, run against the landing tables."""

from tidemark.queries.common_sql import (
    TICK_OHLCV_AGGREGATES,
    CURRENT_DAYS,
    DAILY_BARS_FROM_TICKS,
    TICKS,
)

MERGE_DAILY_BARS = f"""
WITH {CURRENT_DAYS}, {DAILY_BARS_FROM_TICKS}
SELECT t.*, if(d.symbol IS NULL, 'inserted', 'updated') AS action
FROM tick_days t LEFT JOIN current_days d USING (symbol, bar_date)
UNION ALL SELECT *, 'kept' FROM current_days ANTI JOIN tick_days USING (symbol, bar_date)
"""

MERGE_PARTIAL_BARS = f"""
WITH {TICKS}
SELECT symbol, tick_time::DATE AS bar_date,
       min(tick_time) FILTER (price IS NOT NULL) AS open_time,
       max(tick_time) FILTER (price IS NOT NULL) AS close_time, {TICK_OHLCV_AGGREGATES},
       count(DISTINCT date_trunc('hour', received_at)) AS states
FROM ticks GROUP BY ALL HAVING count(price) > 0
"""

STREAM_LIVE_DAILY_BARS = f"""
WITH {TICKS}
SELECT symbol, tick_time::DATE AS bar_date, {TICK_OHLCV_AGGREGATES}, count(*) AS ticks
FROM ticks GROUP BY ALL HAVING count(price) > 0
"""

STREAM_MINUTE_BARS = f"""
WITH {TICKS}
SELECT symbol, date_trunc('minute', tick_time) AS bar_time, {TICK_OHLCV_AGGREGATES},
       sum(price * volume) / nullif(sum(volume) FILTER (price IS NOT NULL), 0) AS vwap
FROM ticks WHERE received_at <= tick_time + INTERVAL 10 MINUTE
GROUP BY ALL HAVING count(price) > 0
"""

STREAM_PROVISIONAL_BARS = f"""
WITH {TICKS}
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, tick_time) AS bar_time, {TICK_OHLCV_AGGREGATES}
FROM ticks GROUP BY ALL HAVING count(price) > 0
"""

LATE_TICKS = (
    f"WITH {TICKS} FROM ticks WHERE received_at > tick_time + INTERVAL 10 MINUTE"
)

EXACT_TICK_DELAYS = f"""
WITH {TICKS}
SELECT symbol, list(floor((epoch_us(received_at) - epoch_us(tick_time)) / 1000)) AS delays_ms
FROM ticks GROUP BY ALL
"""

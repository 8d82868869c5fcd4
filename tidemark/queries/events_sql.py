"""DuckDB reference SQL for the event queries, run against the landing tables."""

from tidemark.queries.common_sql import (
    ADJUSTED_CLOSES,
    CURRENT_EVENTS,
    RESPONSES,
    run_covers_date,
    epoch_to_local_time,
)

_EVENT_ITEMS = f"""{RESPONSES},
mentions AS (FROM responses JOIN items USING (response_id) WHERE feed = 'events' AND sound)"""

_DIGEST_LINE = """strftime(time, '%H:%M') || ': ' || CASE
    WHEN coalesce(text, '') = '' THEN 'N/A'
    WHEN length(text) > 100 THEN left(text, 97) || '...' ELSE text END"""

EVENT_UPDATE = f"""
WITH {_EVENT_ITEMS}, {CURRENT_EVENTS},
applied AS (SELECT DISTINCT symbol, run_date, back_days FROM mentions WHERE is_last)
SELECT * FROM current_events old WHERE NOT EXISTS (
    FROM applied r
    WHERE r.symbol = old.symbol AND {run_covers_date(epoch_to_local_time("old.event_epoch") + "::DATE", "r")})
UNION ALL
SELECT symbol, epoch, time::DATE, nullif(text, '') FROM mentions m
WHERE is_last AND {run_covers_date("time::DATE", "m")} AND NOT EXISTS (
    FROM applied r
    WHERE r.symbol = m.symbol AND r.run_date > m.run_date AND {run_covers_date("m.time::DATE", "r")})
QUALIFY row_number() OVER (PARTITION BY symbol, epoch ORDER BY position DESC) = 1
"""

EVENT_DIGEST = f"""
WITH {_EVENT_ITEMS},
symbols AS (
    SELECT run_date, symbol, count(*) AS symbol_events,
           (sum(count(*)) OVER (PARTITION BY run_date))::BIGINT AS total_events,
           string_agg(
               '  • ' || replace(replace(replace({_DIGEST_LINE}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
               chr(10) ORDER BY time, position) AS lines
    FROM mentions WHERE is_last AND time::DATE = run_date GROUP BY run_date, symbol)
SELECT run_date, symbol, symbol_events, total_events,
       '📢 <b>New Stock Events - ' || run_date || '</b>' || chr(10) || chr(10)
           || 'Found <b>' || total_events || '</b> event(s):' AS heading,
       '<b>' || symbol || '</b> (' || symbol_events || ' event(s)):' || chr(10) || lines AS block
FROM symbols
"""

PARSE_EVENT_RESPONSES = f"""
WITH {_EVENT_ITEMS}
SELECT response_id, position, symbol, epoch AS event_epoch, time AS event_time,
       time::DATE AS event_date, text AS event_text
FROM mentions
"""

STREAM_EVENT_ALERTS = f"""
WITH {_EVENT_ITEMS}
SELECT symbol, epoch AS event_epoch, response_id, {_DIGEST_LINE} AS line
FROM mentions m
WHERE NOT EXISTS (FROM market_events e WHERE e.symbol = m.symbol AND e.event_epoch = m.epoch)
QUALIFY row_number() OVER (PARTITION BY symbol, epoch ORDER BY response_id, position DESC) = 1
"""

EVENT_PRICE_REACTION = f"""
WITH {ADJUSTED_CLOSES}, {CURRENT_EVENTS},
dated AS (
    SELECT symbol, event_epoch, {epoch_to_local_time("event_epoch")}::DATE AS local_date
    FROM current_events),
around AS (
    SELECT symbol, event_epoch, local_date,
           max(bar_date) FILTER (bar_date < local_date) AS base_date,
           arg_max(adjusted_close, bar_date) FILTER (bar_date < local_date) AS base,
           arg_min(adjusted_close, bar_date, 5) FILTER (bar_date >= local_date) AS later
    FROM dated LEFT JOIN closes USING (symbol) GROUP BY ALL)
SELECT symbol, event_epoch, local_date, base_date, later[1] / base AS growth_1,
       later[5] / base AS growth_5
FROM around
"""

WAREHOUSE_TABLE_COPY = """
SELECT 'corporate_actions' AS table_name, symbol, count(*) AS row_count,
       count(DISTINCT ex_date) AS key_count, min(ex_date) AS first_date, max(ex_date) AS last_date
FROM corporate_actions GROUP BY symbol
UNION ALL
SELECT 'market_events', symbol, count(*), count(DISTINCT event_epoch), min(event_date),
       max(event_date)
FROM market_events GROUP BY symbol
"""

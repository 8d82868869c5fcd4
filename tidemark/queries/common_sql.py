"""Shared DuckDB SQL fragments: type parsing expressions and common table expressions (CTEs)."""

OHLCV = ("open", "high", "low", "close", "volume")

HAS_PRICE = "coalesce(open, high, low, close) IS NOT NULL"


def format_ohlcv(template: str) -> str:
    """Substitute each OHLCV column for ``{0}`` in ``template`` and join the results with commas."""
    return ", ".join(template.replace("{0}", name) for name in OHLCV)


def nan_to_null(value: str) -> str:
    """Return SQL that replaces NaN with null in a double expression."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def number(text: str) -> str:
    """Return SQL that casts a string or double to a finite double, or null if invalid."""
    return f"CASE WHEN isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def whole(text: str) -> str:
    """Return SQL that parses a string as an integer, or null if invalid."""
    return f"CASE WHEN ({number(text)}) % 1 = 0 THEN try_cast({text} AS BIGINT) END"


def iso_date(text: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd`` date, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DATE) END"


def iso_time(text: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd HH:mm:ss`` timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMP) END"


def epoch_to_local_time(epoch: str) -> str:
    """Return SQL that converts epoch seconds to exchange local time (UTC+7)."""
    return f"make_timestamp(({epoch} + 7 * 3600) * 1000000)"


def run_covers_date(date_expr: str, run_alias: str) -> str:
    """Return a predicate for whether ``date_expr`` is in the lookback window of ``run_alias``."""
    return f"{run_alias}.run_date - {date_expr} BETWEEN 0 AND {run_alias}.back_days - 1"


def ohlcv_aggregates(time_col: str) -> str:
    """Return the aggregate expressions that roll up multiple bars into one OHLCV bar."""
    return f"""
        first(open ORDER BY {time_col}) FILTER (open IS NOT NULL) AS open, max(high) AS high,
        min(low) AS low, last(close ORDER BY {time_col}) FILTER (close IS NOT NULL) AS close,
        coalesce(sum(volume), 0) AS volume"""


def resample_sql(bars_table: str, resolutions: str) -> str:
    """Return SQL that resamples ``bars_table`` to each ``(label, minutes)`` in ``resolutions``."""
    return f"""
    SELECT resolution, symbol, bucket AS bar_time, {format_ohlcv("{0}")} FROM (
        SELECT resolution, symbol,
               time_bucket(to_minutes(width), bar_time, TIMESTAMP '2001-01-01') AS bucket,
               {ohlcv_aggregates("bar_time")}
        FROM {bars_table}, (VALUES {resolutions}) AS widths(resolution, width) GROUP BY ALL)
    WHERE {HAS_PRICE}"""


def contracts_cte(days_query: str) -> str:
    """Build the ``contracts`` CTE, mapping aliases to contracts per ``day`` of ``days_query``."""
    return f"""
contract_months AS (
    SELECT day, month, month + 14 + ((11 - isodow(month)) % 7)::INT AS expiry
    FROM (SELECT day, (date_trunc('month', day) + to_months(ahead::INT))::DATE AS month
          FROM (SELECT DISTINCT day FROM ({days_query})), range(12) AS months(ahead))),
open_months AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY month) AS nth
    FROM contract_months WHERE expiry >= day),
contracts AS (
    SELECT day, month, expiry,
           ['VN30F1M', 'VN30F2M', 'VN30F1Q', 'VN30F2Q'][
               row_number() OVER (PARTITION BY day ORDER BY month)] AS alias,
           '41I1' || 'ABCDEFGHJKLMNPQRSTVWX'[((year(month) - 2020) % 21 + 21) % 21 + 1]
               || '123456789ABC'[month(month)] || '000' AS code
    FROM open_months WHERE nth <= 2 OR month(month) % 3 = 0
    QUALIFY alias IS NOT NULL)"""


SESSION_MINUTES = """
session_minutes AS (
    SELECT exchange, opens, unnest(generate_series(opens, closes)) AS minute
    FROM (VALUES ('hose_stock', 555, 690), ('hose_stock', 780, 870), ('hose_stock', 885, 885),
                 ('hnx_stock', 540, 690), ('hnx_stock', 780, 870), ('hnx_stock', 885, 885),
                 ('hnx_derivative', 540, 690), ('hnx_derivative', 780, 870),
                 ('hnx_derivative', 885, 885), ('upcom_stock', 540, 690), ('upcom_stock', 780, 900)
         ) AS sessions(exchange, opens, closes))"""


def filled(bars_table: str, step_minutes: str = "1") -> str:
    """Build the ``filled`` CTE, which gap-fills ``bars_table`` over its trading sessions.

    The table must have an ``exchange`` column.
    """
    return f"""{SESSION_MINUTES},
slots AS (
    SELECT symbol, day, day + to_minutes(minute) AS bar_time
    FROM (SELECT DISTINCT symbol, exchange, bar_time::DATE AS day, {step_minutes} AS step FROM {bars_table})
    JOIN session_minutes USING (exchange) WHERE (minute - opens) % step = 0),
filled AS (
    SELECT symbol, bar_time, coalesce(open, carry) AS open, coalesce(high, carry) AS high,
           coalesce(low, carry) AS low, carry AS close, coalesce(volume, 0) AS volume,
           exchange IS NULL AS is_gap
    FROM (SELECT *, last_value(close IGNORE NULLS)
                        OVER (PARTITION BY symbol, day ORDER BY bar_time) AS carry
          FROM slots LEFT JOIN {bars_table} USING (symbol, bar_time)))"""


CLEAN_VALUES = format_ohlcv(nan_to_null("{0}") + " AS {0}")

CURRENT_MINUTES = f"""
current_minutes AS (
    SELECT symbol, bar_time, {CLEAN_VALUES}, row_version, insert_seq FROM minute_bars
    QUALIFY row_number() OVER (
        PARTITION BY symbol, bar_time ORDER BY row_version DESC, insert_seq DESC) = 1)"""

CURRENT_DAYS = f"""
current_days AS (
    SELECT symbol, bar_date, {CLEAN_VALUES} FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY insert_seq DESC) = 1)"""

CURRENT_EVENTS = """
current_events AS (
    SELECT symbol, event_epoch, event_date, event_text FROM market_events
    QUALIFY row_number() OVER (PARTITION BY symbol, event_epoch ORDER BY insert_seq DESC) = 1)"""

_EX_PRICE = """(ref_price - cash_amount + issue_price * issue_rate)
               / nullif(1 + bonus_rate + issue_rate, 0)"""

ACTIONS = f"""
priced_actions AS (
    SELECT *, coalesce({nan_to_null("adjust_price")}, {nan_to_null(_EX_PRICE)}) AS price
    FROM corporate_actions
    QUALIFY row_number() OVER (PARTITION BY symbol, ex_date ORDER BY insert_seq DESC) = 1),
actions AS (
    SELECT symbol, ex_date, {nan_to_null("ref_price")} AS ref_price, price,
           coalesce({nan_to_null("adjust_rate")}, {nan_to_null("price / nullif(ref_price, 0)")}) AS rate,
           coalesce(is_active, true) AS is_active
    FROM priced_actions)"""


def factor(date_expr: str, condition: str = "true") -> str:
    """Return SQL for the cumulative adjustment factor of bar ``b`` on ``date_expr``.

    Only corporate actions (aliased ``a``) that satisfy ``condition`` are included.
    """
    return f"""coalesce((
        SELECT product(rate) FROM actions a
        WHERE a.symbol = b.symbol AND a.rate > 0 AND a.ex_date > {date_expr} AND {condition}), 1)"""


DAILY_BARS_WITH_FACTORS = f"""{CURRENT_DAYS}, {ACTIONS},
factored_days AS (SELECT *, {factor("b.bar_date")} AS factor FROM current_days b)"""

ADJUSTED_CLOSES = f"""{DAILY_BARS_WITH_FACTORS},
closes AS (
    SELECT symbol, bar_date, close * factor AS adjusted_close FROM factored_days WHERE close > 0)"""

TICKS = f"""
ticks AS (
    SELECT DISTINCT tick_id, symbol, tick_time, received_at, {nan_to_null("price")} AS price,
           {nan_to_null("volume")} AS volume
    FROM live_ticks)"""

TICK_OHLCV_AGGREGATES = """
    first(price ORDER BY tick_time, tick_id) FILTER (price IS NOT NULL) AS open,
    max(price) AS high, min(price) AS low,
    last(price ORDER BY tick_time, tick_id) FILTER (price IS NOT NULL) AS close,
    coalesce(sum(volume), 0) AS volume"""

DAILY_BARS_FROM_TICKS = f"""{TICKS},
tick_days AS (
    SELECT symbol, tick_time::DATE AS bar_date, {TICK_OHLCV_AGGREGATES}
    FROM ticks GROUP BY ALL HAVING count(price) > 0)"""

_UNNESTED_OHLCV = ", ".join(
    f"unnest(doc ->> '$.{name[0]}[*]') AS {name}" for name in OHLCV
)
_ARRAY_LENGTHS_MATCH = " AND ".join(
    f"len(doc ->> '$.{name[0]}[*]') = len(doc ->> '$.t[*]')" for name in OHLCV
)
_BAR_EPOCH = "coalesce({}, {})".format(
    *(whole(f"item ->> '{key}'") for key in ("timestamp", "t"))
)
_EVENT_EPOCH = whole("item ->> 'time'")

# ``items`` holds the bars and events of all responses; ``responses`` flags whether each response
# is valid (``sound``) and the latest attempt (``is_last``).
RESPONSES = f"""
documents_sent AS (
    SELECT * EXCLUDE (body), (CASE WHEN json_valid(body) THEN body END)::JSON AS doc
    FROM market_responses),
raw_items AS (
    SELECT response_id, position, {whole("t")} AS epoch, {format_ohlcv("{0}")}, NULL AS text
    FROM (SELECT response_id, generate_subscripts(doc ->> '$.t[*]', 1) AS position,
                 unnest(doc ->> '$.t[*]') AS t, {_UNNESTED_OHLCV}
          FROM documents_sent WHERE feed = 'prices' AND json_type(doc) = 'OBJECT')
    UNION ALL
    SELECT response_id, position,
           CASE feed WHEN 'prices' THEN {_BAR_EPOCH} ELSE {_EVENT_EPOCH} END,
           {format_ohlcv("item ->> '{0}'")}, item ->> 'text'
    FROM (SELECT response_id, feed, generate_subscripts(doc -> '$[*]', 1) AS position,
                 unnest(doc -> '$[*]') AS item
          FROM documents_sent WHERE json_type(doc) = 'ARRAY')),
items AS (
    SELECT response_id, position::INT AS position, epoch, {epoch_to_local_time("epoch")} AS time, text,
           {format_ohlcv(number("{0}") + " AS {0}")}
    FROM raw_items),
responses AS (
    SELECT * EXCLUDE (doc, items, timed), coalesce(items, 0) AS items,
           response_id = max(response_id) OVER (PARTITION BY feed, run_date, symbol) AS is_last,
           coalesce(error IS NULL AND timed IS NOT DISTINCT FROM items AND CASE json_type(doc)
               WHEN 'ARRAY' THEN feed IN ('prices', 'events')
               WHEN 'OBJECT' THEN feed = 'prices' AND (
                   (doc ->> 't') IS NULL OR json_type(doc, 't') = 'ARRAY' AND {_ARRAY_LENGTHS_MATCH})
           END, false) AS sound
    FROM documents_sent LEFT JOIN (
        SELECT response_id, count(*) AS items, count(epoch) AS timed FROM items GROUP BY ALL
    ) USING (response_id))"""


def order_id(text: str) -> str:
    """Return SQL that parses an affiliate order ID as an integer, or null if invalid."""
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '[0-9]{{1,18}}')
               THEN try_cast(trim({text}, ' ') AS BIGINT) END"""


PAYOUT = "coalesce({})".format(
    ", ".join(
        f"nullif({nan_to_null('payout_' + stage)}, 0)"
        for stage in ("pending", "expect", "approved", "rejected")
    )
)


def format_money_sql(amount: str) -> str:
    """Return SQL that formats an amount as a VND display string."""
    return f"""CASE WHEN signbit({amount}) THEN '-' ELSE '' END
               || format('{{:,}}', round_even(abs({amount}), 0)::BIGINT) || ' VND'"""


ORDER_RECORDS = f"""
order_records AS (
    SELECT * REPLACE ({nan_to_null("sale_amount")} AS sale_amount),
           {order_id("adv_order_id")} AS id, {PAYOUT} AS payout
    FROM payout_records),
newest AS (
    SELECT * FROM order_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1)"""

REPORT_DATE = r"""CASE WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}')
                  THEN try_strptime(day, '%d/%m/%Y')::DATE END"""

CAMPAIGN_ID = """nullif(regexp_extract(
    split_part(trim(campaign, ' ' || chr(9) || chr(10) || chr(13)), ' ', 1), '^[0-9]+$'), '')"""

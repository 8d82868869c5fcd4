"""DuckDB reference SQL for the marketing page queries, run against the landing tables."""

from collections.abc import Callable

from tidemark.functions.typed import (
    read_date,
    read_money,
    read_number,
    read_time,
    read_whole,
)
from tidemark.queries.ads_sql import AD_SPEND_SYNC
from tidemark.queries.common_sql import (
    CAMPAIGN_ID,
    PAYOUT,
    REPORT_DATE,
    iso_date,
    iso_time,
    format_money_sql,
    number,
    order_id,
    whole,
)
from tidemark.queries.payouts_sql import LEDGER
from tidemark.sources.feeds import FEEDS


def _at(json_path: str) -> str:
    return number(f"doc ->> '$.{json_path}'")


def _money(text: str) -> str:
    return f"try_cast({text} AS DECIMAL(18, 4))"


def _fields(**parsers: Callable[[str], str]) -> str:
    field_exprs = {
        name: parser(f"(item ->> '{name}')") for name, parser in parsers.items()
    }
    return ", ".join(f"{expr} AS {name}" for name, expr in field_exprs.items())


# ``opened`` holds each page's state; ``listed`` explodes 'ok' pages into one ``item`` per record.
_PAGES = f"""
judged AS (
    SELECT *, page_id = max(page_id) OVER (PARTITION BY feed, account_id, run_date, page_no)
                  AS is_last,
           CASE WHEN error IS NOT NULL THEN 'error'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN CASE feed WHEN 'conversions' THEN (doc ->> '$.status') = 'success'
                               WHEN 'orders' THEN (doc ->> '$.ResponseStatus.Ack') = 'Success'
                               WHEN 'payouts' THEN json_type(doc, '$.data') = 'ARRAY'
                               WHEN 'ad_report' THEN true END THEN 'ok'
                ELSE 'refused' END AS state,
           CASE feed WHEN 'conversions' THEN doc -> '$.data.data[*]'
                     WHEN 'orders' THEN doc -> '$.allianceOrderList[*]'
                     WHEN 'payouts' THEN doc -> '$.data[*]'
                     WHEN 'ad_report' THEN doc -> '$.rows[*]' END AS items
    FROM (SELECT *, (CASE WHEN json_valid(body) THEN body END)::JSON AS doc FROM report_pages)),
opened AS (
    SELECT *, CASE WHEN state = 'ok' THEN len(items)::INT END AS record_count,
           CASE WHEN state = 'ok' THEN coalesce(CASE feed
               WHEN 'conversions' THEN (doc ->> '$.data.nextPage') IS NOT NULL
               WHEN 'orders' THEN page_no::BIGINT * page_size < {_at("orderCount")}
               WHEN 'ad_report' THEN page_size = {_at("countRows")}
               ELSE coalesce({_at("meta.skip")} + len(items), page_no * {_at("meta.limit")})
                    < {_at("meta.total")} END, false) END AS has_next
    FROM judged),
listed AS (
    SELECT page_id, feed, account_id, run_date, page_no, fetched_at, is_last,
           generate_subscripts(items, 1)::INT AS position, unnest(items) AS item
    FROM opened WHERE state = 'ok')"""

_CONVERSION_FIELDS = _fields(
    conversion_id=whole,
    converted_at=iso_time,
    offer=str,
    status=str,
    sale_amount=number,
    payout=number,
    currency=str,
)
_ORDER_FIELDS = _fields(
    orderId=whole,
    orderDate=iso_date,
    orderStatus=str,
    productName=str,
    orderAmount=number,
    settledAmount=number,
    commission=number,
    currency=str,
)
_PAYOUT_FIELDS = _fields(
    adv_order_id=order_id,
    order_time=iso_time,
    advertiser=str,
    status=str,
    sale_amount=number,
    payout_pending=number,
    payout_expect=number,
    payout_approved=number,
    payout_rejected=number,
    sub1=str,
)
_AD_DIMENSION_FIELDS = _fields(day=str, campaign=str, zone=str, geo=str)
_AD_METRIC_FIELDS = _fields(
    impressions=whole, clicks=whole, conversions=whole, money=_money
)

_RECORDS = f"""{_PAGES},
conversion_records AS (SELECT *, {_CONVERSION_FIELDS} FROM listed WHERE feed = 'conversions'),
order_records AS (SELECT *, {_ORDER_FIELDS} FROM listed WHERE feed = 'orders' AND is_last),
payout_page_records AS (
    SELECT *, adv_order_id AS id, {PAYOUT} AS payout
    FROM (SELECT *, {_PAYOUT_FIELDS} FROM listed WHERE feed = 'payouts' AND is_last)),
taken_payouts AS (
    FROM payout_page_records
    WHERE order_time::DATE BETWEEN greatest(DATE '2026-04-01', run_date - 91) AND run_date - 1
      AND id IS NOT NULL AND sale_amount IS NOT NULL)"""

_CONVERSION_COLUMNS = (
    "conversion_id, converted_at, offer, status, sale_amount, payout, currency"
)


def _qualify_latest_by(key_cols: str) -> str:
    return f"""QUALIFY row_number() OVER (PARTITION BY {key_cols}
        ORDER BY run_date DESC, account_id DESC, page_no DESC, position DESC) = 1"""


UNWRAP_REPORT_PAGES = f"""
WITH {_PAGES} SELECT page_id, feed, state, record_count, has_next FROM opened
"""

PAGED_SOURCE = f"""
WITH RECURSIVE {_PAGES},
answers AS (
    SELECT feed, account_id, run_date, page_no, state, record_count, has_next
    FROM opened WHERE is_last),
asked AS (
    SELECT DISTINCT feed, account_id, run_date, 1 AS page_no FROM report_pages
    UNION ALL
    SELECT feed, account_id, run_date, page_no + 1
    FROM asked JOIN answers USING (feed, account_id, run_date, page_no) WHERE has_next)
SELECT feed, account_id, run_date,
       arg_max(CASE WHEN state IS NULL THEN 'missing_page' WHEN state = 'ok' THEN 'complete'
                    ELSE 'bad_page' END, page_no) AS outcome,
       count(record_count)::INT AS pages_read,
       coalesce(sum(record_count), 0)::BIGINT AS records_read
FROM asked LEFT JOIN answers USING (feed, account_id, run_date, page_no) GROUP BY ALL
"""

MARKETING_REQUEST_PLAN = f"""
WITH outcomes AS ({PAGED_SOURCE}),
requests AS (
    SELECT feed, account_id, run_date, feed IN ('conversions', 'ad_report') AND NOT EXISTS (
        FROM outcomes earlier
        WHERE earlier.feed = r.feed AND earlier.account_id = r.account_id
          AND earlier.run_date < r.run_date AND earlier.outcome = 'complete') AS is_initial
    FROM outcomes r WHERE feed IN ('conversions', 'ad_report', 'orders', 'payouts')),
windows AS (
    SELECT *, unnest(generate_series(1, if(feed = 'ad_report' AND is_initial, 14, 1)))::INT AS nth
    FROM requests)
SELECT feed, account_id, run_date, nth AS window_no, is_initial,
       CASE WHEN feed = 'orders' THEN run_date - 90
            WHEN feed = 'payouts' THEN greatest(run_date - 91, DATE '2026-04-01')
            WHEN feed = 'ad_report' OR NOT is_initial THEN run_date - nth END AS start_date,
       CASE WHEN feed = 'orders' THEN run_date
            WHEN feed = 'ad_report' OR NOT is_initial THEN run_date - nth END AS end_date
FROM windows
"""

MAP_ORDER_COLUMNS = f"""
WITH {_RECORDS}
SELECT page_id, position, orderId AS order_id, coalesce(settledAmount, orderAmount) AS amount,
       if(json_exists(item, 'currency'), currency, 'USD') AS currency,
       item ->> 'couponCode' AS coupon, 'web' AS channel, 5 AS source_rank
FROM order_records
"""

AFFILIATE_REVENUE_BY_DAY = f"""
WITH {_RECORDS},
shaped AS (
    SELECT feed, run_date, account_id, page_no, position, conversion_id AS id,
           converted_at::DATE AS order_date, status, currency, sale_amount, payout
    FROM conversion_records WHERE is_last
    UNION ALL
    SELECT feed, run_date, account_id, page_no, position, orderId, orderDate, orderStatus, currency,
           orderAmount, commission
    FROM order_records
    UNION ALL
    SELECT feed, run_date, account_id, page_no, position, id, order_time::DATE, status, 'VND',
           sale_amount, payout
    FROM payout_page_records)
SELECT feed, order_date, lower(status) AS status, currency, count(*) AS order_count,
       coalesce(sum(sale_amount), 0) AS total_sales, coalesce(sum(payout), 0) AS total_commission
FROM (FROM shaped WHERE id IS NOT NULL {_qualify_latest_by("feed, id")}) GROUP BY ALL
"""

CONVERSION_CSV_EXPORT = f"""
WITH {_RECORDS}
SELECT account_id, run_date, conversion_id, converted_at, nullif(offer, '') AS offer,
       nullif(status, '') AS status, sale_amount, payout, nullif(currency, '') AS currency
FROM conversion_records WHERE is_last
"""

CONVERSION_SYNC = f"""
WITH {_RECORDS}
SELECT account_id, {_CONVERSION_COLUMNS}, run_date FROM conversion_records r
WHERE is_last AND conversion_id IS NOT NULL AND (
    converted_at::DATE = run_date - 1 OR run_date = (
        SELECT min(run_date) FROM opened p
        WHERE p.feed = 'conversions' AND p.account_id = r.account_id
          AND p.is_last AND state = 'ok'))
{_qualify_latest_by("account_id, conversion_id")}
"""

STREAM_PAGE_INGEST = f"""
WITH {_RECORDS} SELECT page_id, position, account_id, {_CONVERSION_COLUMNS} FROM conversion_records
"""

ORDER_SYNC = f"""
WITH {_RECORDS}
SELECT orderId AS order_id, orderDate AS order_date, orderStatus AS order_status,
       productName AS product_name, orderAmount AS order_amount, settledAmount AS settled_amount,
       commission, currency, run_date
FROM order_records WHERE orderId IS NOT NULL AND orderDate BETWEEN run_date - 90 AND run_date
{_qualify_latest_by("orderId")}
"""

PAYOUT_SYNC = f"""
WITH {_RECORDS},
winners AS (FROM taken_payouts {_qualify_latest_by("id")}),
ledger AS (
    SELECT id, w.order_time, w.advertiser, w.status, w.sale_amount, w.payout, w.sub1,
           fetched_at AS updated_date, note
    FROM winners w LEFT JOIN payout_ledger USING (id)
    UNION ALL
    SELECT * FROM ({LEDGER}) ANTI JOIN winners USING (id))
SELECT *, {format_money_sql("sale_amount")} AS sale_text, {format_money_sql("payout")} AS payout_text
FROM ledger
"""

AD_PAGE_SYNC = f"""
WITH RECURSIVE {_PAGES},
good AS (FROM opened WHERE feed = 'ad_report' AND is_last AND state = 'ok'),
lines AS (SELECT *, {_AD_DIMENSION_FIELDS}, {_AD_METRIC_FIELDS} FROM listed WHERE feed = 'ad_report' AND is_last),
totals AS (
    SELECT account_id, run_date, {_AD_METRIC_FIELDS}
    FROM (SELECT *, doc -> 'total' AS item FROM good WHERE page_no = 1)),
spent AS (
    SELECT g.account_id, g.run_date, g.page_no, has_next, coalesce(sum(money), 0) AS page_money,
           max(money) FILTER (position = 1) AS first_money
    FROM good g LEFT JOIN lines USING (page_id) GROUP BY ALL),
asked AS (
    SELECT account_id, run_date, 1 AS page_no, 0::DECIMAL(38, 4) AS so_far, money AS claimed
    FROM totals
    UNION ALL
    SELECT account_id, run_date, page_no + 1, so_far + page_money, claimed
    FROM asked JOIN spent USING (account_id, run_date, page_no)
    WHERE has_next AND first_money > 0
      AND NOT coalesce(claimed <> 0
                       AND (so_far + page_money) * 100 >= claimed * 99::HUGEINT, false))
SELECT account_id, run_date, page_no, position, {REPORT_DATE} AS report_date,
       CASE WHEN report_date IS NULL THEN day END AS day, campaign, {CAMPAIGN_ID} AS campaign_id,
       zone, geo, impressions, clicks, conversions, money
FROM asked JOIN lines USING (account_id, run_date, page_no)
UNION ALL
SELECT account_id, run_date, 0, 0, run_date - 1, NULL, 'Total', 'Total', 'Total', 'Total',
       impressions, clicks, conversions, money
FROM totals WHERE money IS NOT NULL
"""

MARKETING_DAILY_RUN = f"""
WITH {_RECORDS}
SELECT 'ads' AS task, 1 AS task_order, count(*) AS rows_written, 1 AS times_completed
FROM ({AD_SPEND_SYNC}) WHERE report_date = '2026-06-22'
UNION ALL
SELECT 'conversions', 2, count(DISTINCT (account_id, conversion_id)), 1 FROM conversion_records
WHERE is_last AND run_date = '2026-06-23' AND converted_at::DATE = '2026-06-22'
  AND conversion_id IS NOT NULL
UNION ALL
SELECT 'payouts', 3, count(DISTINCT id), 1 FROM taken_payouts WHERE run_date = '2026-06-23'
"""

BAD_CONVERSION_PAGES = (
    f"FROM ({UNWRAP_REPORT_PAGES}) WHERE feed = 'conversions' AND state <> 'ok'"
)

_SQL_PARSERS = {
    read_whole: whole,
    read_number: number,
    read_money: _money,
    read_date: iso_date,
    read_time: iso_time,
}
_PARSES_TO_NULL = " ".join(
    f"WHEN '{reader.__name__}' THEN ({sql_parser('text')}) IS NULL"
    for reader, sql_parser in _SQL_PARSERS.items()
)
_DECLARED_FIELDS = ", ".join(
    f"('{feed.name}', '{name}', '{reader.__name__}')"
    for feed in FEEDS
    for name, reader in feed.fields.items()
)
_COUNTS_BY_TYPE = ", ".join(
    f"count(*) FILTER (kind = '{json_type}') AS as_{json_type}"
    for json_type in ("null", "text", "number", "boolean", "list", "object")
)

FEED_FIELD_AUDIT = f"""
WITH {_PAGES},
declared(feed, field, reader) AS (VALUES {_DECLARED_FIELDS}),
runs AS (SELECT feed, run_date, count(*) AS records FROM listed WHERE is_last GROUP BY ALL),
sent AS (
    SELECT feed, run_date, field, '/' || replace(replace(field, '~', '~0'), '/', '~1') AS pointer,
           item ->> pointer AS text,
           CASE json_type(item, pointer) WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'text'
               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object'
               ELSE 'number' END AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(item))) AS field FROM listed WHERE is_last)),
usual AS (
    SELECT feed, run_date, field, first(kind ORDER BY times DESC, kind) AS usual_type
    FROM (SELECT feed, run_date, field, kind, count(*) AS times FROM sent GROUP BY ALL)
    WHERE kind <> 'null' GROUP BY ALL),
counted AS (
    SELECT feed, run_date, field, reader IS NOT NULL AS is_declared, records,
           records - count(kind) AS absent, {_COUNTS_BY_TYPE},
           count(text) FILTER (CASE reader {_PARSES_TO_NULL} END) AS unreadable
    FROM runs
    JOIN (SELECT feed, field FROM sent UNION SELECT feed, field FROM declared) USING (feed)
    LEFT JOIN declared USING (feed, field) LEFT JOIN sent USING (feed, run_date, field)
    GROUP BY feed, run_date, field, reader, records)
SELECT *, CASE WHEN absent = records AND lag(absent < records) OVER by_run THEN 'gone'
               WHEN absent < records AND lag(absent = records) OVER by_run THEN 'new'
               WHEN usual_type <> lag(usual_type) OVER by_run THEN 'retyped' END AS change
FROM counted LEFT JOIN usual USING (feed, run_date, field)
WINDOW by_run AS (PARTITION BY feed, field ORDER BY run_date)
QUALIFY is_declared OR absent < records OR change = 'gone'
"""

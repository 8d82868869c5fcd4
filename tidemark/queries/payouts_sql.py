"""DuckDB reference SQL for the payout queries, run against the landing tables."""

from tidemark.queries.common_sql import ORDER_RECORDS, nan_to_null, format_money_sql

LEDGER = f"""
SELECT * REPLACE ({nan_to_null("sale_amount")} AS sale_amount, {nan_to_null("payout")} AS payout)
FROM payout_ledger
"""

_ORDER_AND_LEDGER_CTES = f"{ORDER_RECORDS}, ledger AS ({LEDGER})"

NORMALIZE_PAYOUTS = f"""
WITH {ORDER_RECORDS}
SELECT record_id, id, status, sale_amount, {format_money_sql("sale_amount")} AS sale_text, payout,
       {format_money_sql("payout")} AS payout_text, sub1, TIMESTAMP '2026-06-23 10:00:00' AS updated_date
FROM order_records WHERE id IS NOT NULL AND sale_amount IS NOT NULL
"""

FILTER_PAYOUTS = f"""
WITH {ORDER_RECORDS}
SELECT id, order_time, advertiser, sale_amount, payout, sub1 FROM newest
WHERE status = 'approved' AND order_time::DATE BETWEEN '2026-04-01' AND '2026-06-22'
"""

ORDER_ID_AUDIT = f"""
WITH {ORDER_RECORDS},
ids AS (
    SELECT id, count(*) AS seen, count(DISTINCT adv_order_id) AS spellings
    FROM order_records WHERE id IS NOT NULL GROUP BY id)
SELECT count(*) AS records, count(DISTINCT adv_order_id) AS distinct_texts,
       count(DISTINCT id) AS distinct_ids, count(*) - count(id) AS unusable_records,
       (SELECT count(*) FROM ids WHERE seen > 1) AS repeated_ids,
       (SELECT count(*) FROM ids WHERE spellings > 1) AS respelled_ids,
       (SELECT coalesce(max(seen), 0) FROM ids) AS max_records_per_id
FROM order_records
"""

RECONCILE_PAYOUT_LEDGER = f"""
WITH {_ORDER_AND_LEDGER_CTES},
sent AS (
    FROM order_records WHERE id IS NOT NULL AND sale_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1)
SELECT id, CASE
           WHEN l.id IS NULL THEN 'not_in_ledger' WHEN f.id IS NULL THEN 'not_in_feed'
           WHEN l.status IS DISTINCT FROM f.status THEN 'status_differs'
           WHEN l.sale_amount IS DISTINCT FROM f.sale_amount OR l.payout IS DISTINCT FROM f.payout
           THEN 'amount_differs' ELSE 'equal' END AS finding,
       l.status AS ledger_status, f.status AS feed_status, l.payout AS ledger_payout,
       f.payout AS feed_payout, coalesce(f.payout, 0) - coalesce(l.payout, 0) AS payout_gap,
       (f.order_time::DATE BETWEEN '2026-04-01' AND '2026-06-22') IS TRUE AS in_window
FROM ledger l FULL JOIN sent f USING (id)
"""

PAYOUT_STATUS_HISTORY = f"""
WITH {ORDER_RECORDS},
sightings AS (
    SELECT id, fetched_at, lower(arg_max(status, record_id)) AS status
    FROM order_records WHERE id IS NOT NULL AND status IS NOT NULL GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at)
              - row_number() OVER (PARTITION BY id, status ORDER BY fetched_at) AS stretch
    FROM sightings)
SELECT id, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY min(fetched_at)) AS valid_to,
       status, count(*) AS sightings
FROM numbered GROUP BY id, status, stretch
"""

UPSERT_PAYOUTS = f"""
WITH {_ORDER_AND_LEDGER_CTES}
SELECT id, l.order_time, l.advertiser, n.status, n.sale_amount, l.payout, n.sub1,
       fetched_at AS updated_date, note, if(l.id IS NULL, 'inserted', 'updated') AS action
FROM newest n LEFT JOIN ledger l USING (id)
UNION ALL SELECT *, 'kept' FROM ledger ANTI JOIN newest USING (id)
"""

DATABASE_UPSERT = f"SELECT id, status, sale_amount, note FROM ({UPSERT_PAYOUTS})"

INSERT_MISSING_ORDERS = f"""
WITH {_ORDER_AND_LEDGER_CTES}
SELECT *, false AS inserted FROM ledger
UNION ALL BY NAME SELECT id, true AS inserted FROM newest ANTI JOIN ledger USING (id)
"""

DELETE_LEDGER_ROWS = f"""
{LEDGER} WHERE (status = 'rejected' AND order_time < '2026-04-01') IS NOT TRUE
"""

STREAM_PAYOUT_UPSERT = f"""
WITH {_ORDER_AND_LEDGER_CTES},
winners AS (
    FROM order_records WHERE id IS NOT NULL AND sale_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, record_id DESC) = 1),
applied AS (
    SELECT id, w.order_time, w.advertiser, w.status, w.sale_amount, w.payout, w.sub1,
           fetched_at AS updated_date, note
    FROM winners w LEFT JOIN ledger l USING (id) WHERE (l.updated_date > fetched_at) IS NOT TRUE)
SELECT * FROM applied UNION ALL SELECT * FROM ledger ANTI JOIN applied USING (id)
"""

INVALID_ORDER_RECORDS = f"""
WITH {ORDER_RECORDS} FROM order_records WHERE id IS NULL OR sale_amount IS NULL
"""

EXACT_ORDER_COUNTS = f"""
WITH {ORDER_RECORDS}
SELECT grouping(advertiser) = 1 AS is_total, advertiser, count(*), count(DISTINCT id)
FROM order_records WHERE id IS NOT NULL GROUP BY ROLLUP (advertiser)
"""

LABELLED_ORDERS = f"""
WITH {ORDER_RECORDS}
SELECT id, CASE lower(status) WHEN 'approved' THEN 1 WHEN 'rejected' THEN 0 END AS label,
       if(label IS NULL, 'open', if(order_time < '2026-05-10', 'train', 'test')) AS split,
       advertiser
FROM newest WHERE order_time IS NOT NULL
"""

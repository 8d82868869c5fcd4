"""DuckDB reference SQL for the ad queries, run against the landing tables."""

from tidemark.queries.common_sql import CAMPAIGN_ID, ORDER_RECORDS, REPORT_DATE

AD_LINES = f"""
ad_lines AS (SELECT *, {REPORT_DATE} AS report_date, {CAMPAIGN_ID} AS campaign_id FROM ad_rows),
dated AS (FROM ad_lines WHERE report_date IS NOT NULL)"""

_SPEND_SUM = "coalesce(sum(money), 0)::DECIMAL(28, 4) AS money"
_METRIC_SUMS = f"""coalesce(sum(impressions), 0)::BIGINT AS impressions,
            coalesce(sum(clicks), 0)::BIGINT AS clicks,
            coalesce(sum(conversions), 0)::BIGINT AS conversions, {_SPEND_SUM}"""
_UNIT_COSTS = """1000 * money::DOUBLE / nullif(impressions, 0) AS cpm,
            money::DOUBLE / nullif(clicks, 0) AS cpc, money::DOUBLE / nullif(conversions, 0) AS cp,
            100 * clicks::DOUBLE / nullif(impressions, 0) AS ctr"""

_PROMO_AD_LINES = f"""{AD_LINES},
promoted AS (
    FROM dated WHERE campaign_id IS NOT NULL
    QUALIFY bool_or(campaign ILIKE '%promo%') OVER (PARTITION BY report_date, campaign_id))"""


def _spend_rank_cte(source: str) -> str:
    return f"""
ranked AS (
    SELECT *, row_number() OVER by_spend AS spend_rank, sum(money) OVER by_spend AS running_money,
           sum(money) OVER (PARTITION BY report_date) AS day_total
    FROM (SELECT report_date, campaign, campaign_id, zone, geo, {_METRIC_SUMS} FROM {source} GROUP BY ALL)
    WINDOW by_spend AS (PARTITION BY report_date ORDER BY money DESC, campaign NULLS LAST,
                        zone NULLS LAST, geo NULLS LAST))"""


NORMALIZE_AD_ROWS = f"""
WITH {AD_LINES}
SELECT report_date, CASE WHEN report_date IS NULL THEN day END AS day, campaign, campaign_id, zone,
       geo, impressions, clicks, conversions, money
FROM ad_lines
"""

SELECT_CAMPAIGNS = f"""
WITH {_PROMO_AD_LINES}
SELECT report_date, campaign_id, count(DISTINCT campaign) AS names, count(*) AS detail_rows,
       {_SPEND_SUM}
FROM promoted GROUP BY ALL
"""

AD_CAMPAIGN_REPORT = f"""
SELECT * EXCLUDE (zones), {_UNIT_COSTS}, zones
FROM (SELECT campaign, {_METRIC_SUMS}, count(DISTINCT zone) AS zones FROM ad_rows GROUP BY ALL)
"""

AD_DETAIL_WITH_TOTALS = f"""
WITH {AD_LINES}
SELECT *, {_UNIT_COSTS} FROM (
    SELECT report_date, false AS is_total, campaign, zone, geo, {_METRIC_SUMS} FROM dated GROUP BY ALL
    UNION ALL
    SELECT report_date, true, 'Total', 'Total', 'Total', {_METRIC_SUMS} FROM dated GROUP BY report_date)
"""

SPEND_COVERAGE = f"""
WITH {AD_LINES}, {_spend_rank_cte("dated")}
SELECT report_date, spend_rank, campaign, zone, geo, money, running_money, day_total FROM ranked
QUALIFY count(*) FILTER (day_total <> 0 AND running_money * 100 >= day_total * 99 OR money <= 0)
    OVER (PARTITION BY report_date ORDER BY spend_rank
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
"""

TOP_SPEND_PAGE = f"""
WITH {AD_LINES}, {_spend_rank_cte("dated")}
SELECT report_date, spend_rank, campaign, zone, geo, impressions, clicks, conversions, money
FROM ranked WHERE spend_rank <= 100
"""

APPROX_SPEND_CUTOFF = f"""
WITH {AD_LINES},
shares AS (
    SELECT *, sum(money) OVER (PARTITION BY report_date ORDER BY money DESC) * 100
              >= sum(money) OVER (PARTITION BY report_date) * 99 AS covering
    FROM dated WHERE money > 0)
SELECT report_date, count(*) AS line_count, sum(money)::DECIMAL(28, 4) AS total_money,
       max(money) FILTER (covering) AS cutoff
FROM shares GROUP BY ALL
"""

CAMPAIGN_RETURN = f"""
WITH {AD_LINES}, {ORDER_RECORDS},
spend AS (
    SELECT report_date, campaign_id, {_SPEND_SUM}
    FROM dated WHERE campaign_id IS NOT NULL GROUP BY ALL),
tagged AS (
    SELECT report_date, campaign_id, money, count(id) AS order_count,
           count(id) FILTER (status = 'approved') AS approved_count,
           coalesce(sum(payout) FILTER (status = 'approved'), 0) AS approved_payout
    FROM spend LEFT JOIN newest ON sub1 = campaign_id AND order_time::DATE = report_date
    GROUP BY ALL)
SELECT *, CASE WHEN money > 0 THEN approved_payout / money END AS payout_per_spend FROM tagged
"""

AD_SPEND_SYNC = f"""
WITH {_PROMO_AD_LINES}, {_spend_rank_cte("promoted WHERE report_date BETWEEN '2026-06-08' AND '2026-06-22'")},
spend_pages AS (
    SELECT report_date, (spend_rank - 1) // 100 AS page, max(money) <= 0 OR max(day_total) <> 0
               AND arg_max(running_money, spend_rank) * 100 >= max(day_total) * 99 AS stops
    FROM ranked GROUP BY report_date, page)
SELECT *, {_UNIT_COSTS} FROM (
    SELECT * EXCLUDE (spend_rank, running_money, day_total) FROM ranked r
    WHERE NOT EXISTS (FROM spend_pages p WHERE p.report_date = r.report_date AND stops
                                           AND page < (spend_rank - 1) // 100)
    UNION ALL
    SELECT report_date, 'Total', 'Total', 'Total', 'Total', {_METRIC_SUMS}
    FROM ranked GROUP BY report_date)
"""

STREAM_AD_SPEND = f"""
WITH {AD_LINES}
SELECT report_date, campaign_id, count(*) AS line_count, {_METRIC_SUMS} FROM dated GROUP BY ALL
"""

UNDATED_AD_LINES = f"WITH {AD_LINES} FROM ad_lines WHERE report_date IS NULL"

_CONVERSION_TOTALS = """sum(clicks), sum(conversions) FROM dated
WHERE clicks > 0 AND conversions BETWEEN 0 AND clicks"""

# The conversion model's test set, and the training totals used to fit its baselines.
TEST_SET_PLACEMENTS = f"""
WITH {AD_LINES} SELECT campaign, zone, geo, {_CONVERSION_TOTALS} AND report_date >= '2026-06-19' GROUP BY ALL
"""
TRAINING_SET_CAMPAIGNS = f"""
WITH {AD_LINES} SELECT campaign, {_CONVERSION_TOTALS} AND report_date < '2026-06-19' GROUP BY ALL
"""

"""DuckDB reference SQL for the futures queries, run against the landing tables."""

from tidemark.queries.common_sql import ADJUSTED_CLOSES, CURRENT_DAYS, contracts_cte

_DATE_SPINE = """
    SELECT unnest(generate_series(min(bar_date), max(bar_date), INTERVAL 1 DAY))::DATE AS day
    FROM daily_bars"""
_MARKET_CONTRACTS = contracts_cte("SELECT bar_date AS day FROM daily_bars")

CONTRACT_CALENDAR = f"""
WITH {contracts_cte(_DATE_SPINE)}
SELECT day AS base_date, alias, month AS contract_month, expiry AS expiry_date,
       code AS contract_code
FROM contracts
"""

CONTINUOUS_FUTURES = f"""
WITH {CURRENT_DAYS}, {_MARKET_CONTRACTS}
SELECT alias, bar_date, code AS contract_code, open, high, low, close, volume,
       coalesce(code <> lag(code) OVER (PARTITION BY alias ORDER BY bar_date), false) AS rolled,
       CASE WHEN close > 0 THEN close / (
           SELECT arg_max(e.close, e.bar_date) FROM current_days e
           WHERE e.symbol = b.symbol AND e.bar_date < b.bar_date AND e.close > 0) END AS growth
FROM current_days b JOIN contracts ON day = bar_date AND code = symbol
"""

FUTURES_HEDGE_RATIOS = f"""
WITH {ADJUSTED_CLOSES}, {_MARKET_CONTRACTS},
market_days AS (
    SELECT bar_date, lag(bar_date) OVER (ORDER BY bar_date) AS day_before
    FROM (SELECT DISTINCT bar_date FROM daily_bars)),
moves AS (
    SELECT c.symbol, c.bar_date, ln(c.adjusted_close / e.adjusted_close) AS move
    FROM closes c JOIN market_days USING (bar_date)
    JOIN closes e ON e.symbol = c.symbol AND e.bar_date = day_before),
market AS (
    SELECT bar_date, move AS market_move
    FROM moves JOIN contracts ON day = bar_date AND code = symbol AND alias = 'VN30F1M')
SELECT symbol, count(*) AS day_count, regr_slope(move, market_move) AS beta,
       regr_intercept(move, market_move) AS alpha
FROM moves JOIN market USING (bar_date) JOIN listings USING (symbol)
WHERE market_type = 'base_stock'
GROUP BY symbol HAVING count(*) >= 30 AND count(DISTINCT market_move) > 1
"""

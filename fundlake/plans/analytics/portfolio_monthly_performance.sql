WITH held AS {{silver_etf_portfolio}},
prices AS (SELECT isu_cd, bas_dd AS priced_dd, tdd_clsprc AS price FROM {{silver_etf_trades}} WHERE tdd_clsprc > 0),
calendar AS (SELECT bas_dd, lag(bas_dd) OVER (ORDER BY bas_dd) AS previous_dd FROM (SELECT DISTINCT bas_dd FROM held)),
steps AS (
    SELECT customer_id, etf_code, calendar.bas_dd, previous_dd,
        sum(if(held.bas_dd = previous_dd, qty, 0)) AS previous_qty, sum(if(held.bas_dd = previous_dd, 0, qty)) AS qty
    FROM held JOIN calendar ON held.bas_dd IN (calendar.bas_dd, previous_dd)
    WHERE held.qty > 0 AND previous_dd IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT customer_id, bas_dd, sum(previous_qty * earlier.price) AS base,
        sum(previous_qty * (later.price - earlier.price)) AS gain, sum((qty - previous_qty) * later.price) AS flow
    FROM steps
    ASOF JOIN prices AS earlier ON earlier.isu_cd = etf_code AND earlier.priced_dd <= previous_dd
    ASOF JOIN prices AS later ON later.isu_cd = etf_code AND later.priced_dd <= bas_dd
    GROUP BY ALL
)
SELECT customer_id, left(bas_dd, 7) AS bas_month, sum(gain) AS market_gain, sum(flow) AS net_purchase,
    count(*) FILTER (base > 0) AS invested_days, product(1 + gain / base) FILTER (base > 0) AS growth_factor
FROM days
GROUP BY ALL

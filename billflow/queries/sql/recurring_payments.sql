-- uses: first_records
WITH paid AS (
    SELECT folder, counterparty, amount, strftime(trade_time, '%Y-%m') AS paid_in,
        year(trade_time) * 12 + month(trade_time) - dense_rank() OVER (
            PARTITION BY folder, counterparty, amount ORDER BY paid_in
        ) AS run
    FROM first_records
    WHERE direction = 1 AND amount > 0 AND counterparty != ''
)
SELECT folder, counterparty, amount, min(paid_in) AS first_month, max(paid_in) AS last_month,
    count(DISTINCT paid_in)::INT AS months, count(*) AS payments
FROM paid
GROUP BY folder, counterparty, amount, run
HAVING count(DISTINCT paid_in) >= 3

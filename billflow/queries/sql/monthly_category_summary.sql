-- uses: labelled_facts
WITH monthly AS (
    SELECT trade_month, date_trunc('month', trade_date) AS first_day, main_cat,
        sum(amount)::DECIMAL(20, 2) AS total_amount, count(*) AS transaction_count
    FROM labelled_facts
    WHERE direction = 1 AND main_cat IS NOT NULL
    GROUP BY ALL
)
SELECT m.trade_month, m.main_cat, m.total_amount, m.transaction_count,
    coalesce(p.total_amount, 0) AS previous_amount,
    (m.total_amount - previous_amount)::DECIMAL(20, 2) AS change
FROM monthly m
LEFT JOIN monthly p ON p.main_cat = m.main_cat AND p.first_day + INTERVAL 1 MONTH = m.first_day

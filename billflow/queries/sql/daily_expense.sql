SELECT trade_time::DATE AS trade_date, sum(amount)::DECIMAL(20, 2) AS total,
    count(*) AS transaction_count
FROM fact_transactions
WHERE direction = 1
GROUP BY trade_date

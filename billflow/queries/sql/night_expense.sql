SELECT hour(trade_time)::INT AS trade_hour, sum(amount)::DECIMAL(20, 2) AS total,
    count(*) AS transaction_count
FROM fact_transactions
WHERE direction = 1 AND trade_hour IN (0, 1, 2, 3, 22, 23)
GROUP BY trade_hour

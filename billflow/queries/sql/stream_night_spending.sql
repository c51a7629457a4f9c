SELECT trade_time::DATE - if(hour(trade_time) < 4, 1, 0) AS night_date,
    sum(amount)::DECIMAL(20, 2) AS total, count(*) AS transaction_count, max(amount) AS largest
FROM fact_transactions
WHERE direction = 1 AND hour(trade_time) NOT BETWEEN 4 AND 21
GROUP BY night_date

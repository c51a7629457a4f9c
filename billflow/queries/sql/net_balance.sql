SELECT coalesce(sum(amount) FILTER (direction = 0), 0)::DECIMAL(20, 2) AS total_income,
    coalesce(sum(amount) FILTER (direction = 1), 0)::DECIMAL(20, 2) AS total_expense,
    (total_income - total_expense)::DECIMAL(20, 2) AS balance,
    balance::VARCHAR AS balance_text,
    min(trade_time::DATE) FILTER (direction = 1) AS start_date,
    max(trade_time::DATE) FILTER (direction = 1) AS end_date
FROM fact_transactions

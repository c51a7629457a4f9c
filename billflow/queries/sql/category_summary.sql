SELECT main_cat, sum(amount)::DECIMAL(20, 2) AS total_amount, count(*) AS transaction_count
FROM fact_transactions JOIN dim_categories USING (category_id)
WHERE direction = 1
GROUP BY main_cat

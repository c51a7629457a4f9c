SELECT f.*, main_cat, is_essential,
    trade_time::DATE AS trade_date, strftime(trade_time, '%Y-%m') AS trade_month
FROM fact_transactions f LEFT JOIN dim_categories USING (category_id)

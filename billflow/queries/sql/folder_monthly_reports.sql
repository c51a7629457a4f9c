-- uses: labelled_records
WITH owned AS (
    SELECT folder, strftime(trade_time, '%Y-%m') AS trade_month, trade_time, amount, direction,
        arg_max(main_cat, arrival) FILTER (main_cat IS NOT NULL) OVER repeats AS main_cat
    FROM labelled_records
    WINDOW repeats AS (PARTITION BY folder, trans_hash)
    QUALIFY arrival = min(arrival) OVER repeats
), tops AS (
    SELECT folder, trade_month, main_cat AS top_category
    FROM owned
    WHERE direction = 1 AND main_cat IS NOT NULL
    GROUP BY folder, trade_month, main_cat
    QUALIFY row_number() OVER (
        PARTITION BY folder, trade_month ORDER BY sum(amount) DESC, main_cat
    ) = 1
)
SELECT folder, trade_month, count(*) AS transactions,
    sum(if(direction = 0, amount, 0))::DECIMAL(20, 2) AS total_income,
    sum(if(direction = 1, amount, 0))::DECIMAL(20, 2) AS total_expense,
    (total_income - total_expense)::DECIMAL(20, 2) AS balance,
    sum(if(direction = 1 AND hour(trade_time) NOT BETWEEN 4 AND 21, amount, 0))::DECIMAL(20, 2)
        AS night_expense,
    top_category
FROM owned LEFT JOIN tops USING (folder, trade_month)
GROUP BY folder, trade_month, top_category

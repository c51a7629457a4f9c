-- uses: labelled_facts, category_ranking
WITH expenses AS (FROM labelled_facts WHERE direction = 1), items AS (
    SELECT if(direction = 1, 'expense_by_category', 'income_by_category') AS section,
        main_cat AS item, position, total
    FROM category_ranking WHERE direction IN (0, 1)
    UNION ALL
    SELECT 'daily_expense', trade_date::VARCHAR, row_number() OVER (ORDER BY trade_date),
        sum(amount)
    FROM expenses GROUP BY trade_date
    UNION ALL
    SELECT 'night_expense', hour(trade_time)::VARCHAR,
        row_number() OVER (ORDER BY hour(trade_time)), sum(amount)
    FROM expenses WHERE hour(trade_time) NOT BETWEEN 4 AND 21 GROUP BY hour(trade_time)
    UNION ALL
    SELECT 'summary', 'total_income', 1, sum(amount) FROM labelled_facts WHERE direction = 0
    UNION ALL
    SELECT 'summary', 'total_expense', 2, sum(amount) FROM expenses
    UNION ALL
    SELECT 'summary', 'balance', 3, sum(CASE direction WHEN 0 THEN amount WHEN 1 THEN -amount END)
    FROM labelled_facts
)
SELECT section, item, position::INT AS position, coalesce(total, 0)::DECIMAL(20, 2) AS total,
    (SELECT min(trade_date) FROM expenses) AS start_date,
    (SELECT max(trade_date) FROM expenses) AS end_date
FROM items

-- uses: labelled_facts
WITH calendar AS (
    SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE
        AS trade_date
    FROM labelled_facts
    WHERE direction IN (0, 1)
), daily AS (
    SELECT trade_date,
        sum(if(direction = 0, amount, 0))::DECIMAL(20, 2) AS income,
        sum(if(direction = 1, amount, 0))::DECIMAL(20, 2) AS expense
    FROM calendar LEFT JOIN labelled_facts USING (trade_date)
    GROUP BY trade_date
)
SELECT *,
    sum(expense) OVER (ORDER BY trade_date ROWS 6 PRECEDING)::DECIMAL(20, 2) AS expense_7d,
    sum(income - expense) OVER (ORDER BY trade_date)::DECIMAL(20, 2) AS running_balance
FROM daily

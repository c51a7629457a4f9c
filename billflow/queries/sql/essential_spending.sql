-- uses: labelled_facts
SELECT trade_month,
    sum(if(is_essential != 0, amount, 0))::DECIMAL(20, 2) AS essential,
    sum(if(is_essential = 0, amount, 0))::DECIMAL(20, 2) AS discretionary,
    sum(if(is_essential IS NULL, amount, 0))::DECIMAL(20, 2) AS uncategorised,
    essential::DOUBLE / nullif(sum(amount), 0)::DOUBLE AS essential_share
FROM labelled_facts
WHERE direction = 1
GROUP BY trade_month

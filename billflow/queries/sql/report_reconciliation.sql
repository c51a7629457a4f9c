-- uses: labelled_facts
SELECT trade_month,
    CASE direction WHEN 0 THEN 'income' WHEN 1 THEN 'expense' ELSE 'neither' END AS flow,
    count(*) AS facts, sum(amount)::DECIMAL(20, 2) AS total,
    sum(if(main_cat IS NOT NULL, amount, 0))::DECIMAL(20, 2) AS categorised,
    sum(if(category_id IS NULL, amount, 0))::DECIMAL(20, 2) AS uncategorised,
    (total - categorised - uncategorised)::DECIMAL(20, 2) AS orphaned
FROM labelled_facts
GROUP BY trade_month, flow

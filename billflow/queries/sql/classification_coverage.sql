-- uses: first_records, name_labels
SELECT strftime(trade_time, '%Y-%m') AS trade_month, source, count(*) AS transactions,
    count(DISTINCT counterparty) AS names,
    sum(if(direction = 1, amount, 0))::DECIMAL(20, 2) AS expense,
    count(*) / sum(count(*)) OVER (PARTITION BY trade_month) AS share
FROM first_records JOIN name_labels USING (counterparty)
GROUP BY trade_month, source

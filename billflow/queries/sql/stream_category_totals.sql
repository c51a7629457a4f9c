-- uses: first_records, last_labels
SELECT strftime(trade_time, '%Y-%m') AS trade_month, main_cat,
    sum(amount)::DECIMAL(20, 2) AS total, count(*) AS transaction_count
FROM first_records JOIN last_labels USING (trans_hash)
WHERE direction = 1 AND main_cat IS NOT NULL
GROUP BY ALL

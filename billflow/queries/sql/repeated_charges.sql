-- uses: first_records
SELECT trans_hash, lag(trans_hash) OVER charges AS previous_hash, folder, counterparty, amount,
    date_diff('second', lag(trade_time) OVER charges, trade_time) AS gap_seconds
FROM first_records
WHERE direction = 1 AND amount > 0
WINDOW charges AS (PARTITION BY folder, counterparty, amount ORDER BY trade_time, trans_hash)
QUALIFY gap_seconds <= 60

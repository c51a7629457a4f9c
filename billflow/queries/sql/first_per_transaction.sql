-- uses: first_records
SELECT trans_hash, file_id, row_no, folder, trade_time, counterparty, amount, direction, status,
    occurrences
FROM first_records

SELECT DISTINCT file_id, row_no,
    left(sha256(nullif(trans_no, '')), 32) AS trans_hash,
    left(sha256(nullif(merchant_order_no, '')), 32) AS order_hash,
    counterparty, amount_raw
FROM bill_rows

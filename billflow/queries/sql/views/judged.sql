WITH texts AS (
    SELECT DISTINCT
        file_id, row_no, folder, arrived_at,
        coalesce(trade_time_raw, '') AS time_text,
        regexp_replace(replace(amount_raw, ',', ''), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
            AS amount_text,
        CASE direction_raw WHEN '收入' THEN 0 WHEN '支出' THEN 1 END AS direction,
        coalesce(trade_type, '') AS trade_type,
        coalesce(counterparty, '') AS counterparty,
        coalesce(payment_method, '') AS payment_method,
        coalesce(status, '') AS status,
        left(sha256(nullif(trans_no, '')), 32) AS trans_hash
    FROM bill_rows
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(amount_text AS DECIMAL(10, 2)) END AS amount,
        CASE WHEN length(time_text) = 19 AND try_cast(time_text AS TIMESTAMP)::VARCHAR = time_text
            THEN try_cast(time_text AS TIMESTAMP) END AS trade_time
    FROM texts
)
SELECT *,
    row_number() OVER (ORDER BY arrived_at, file_id, row_no) AS arrival,
    CASE
        WHEN time_text = '' THEN 'blank'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN trade_time IS NULL THEN 'bad_time'
        WHEN trans_hash IS NULL THEN 'no_number'
        WHEN length(trade_type) > 32 OR length(payment_method) > 32 OR length(status) > 16
            OR length(counterparty) > 128 THEN 'too_long'
        ELSE 'valid'
    END AS verdict
FROM typed

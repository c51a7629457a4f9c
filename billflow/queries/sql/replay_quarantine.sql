-- uses: judged, name_labels, facts_after_load, merchants_after_load
WITH mended AS (
    SELECT DISTINCT file_id, row_no,
        regexp_replace(trade_time_raw, '^(\d{4})/(\d\d)/(\d\d \d\d:\d\d)$', '\1-\2-\3:00')
            AS mended_time,
        amount_raw
            .regexp_replace('^[\s\v\x85\pZ]*¥?|元?[\s\v\x85\pZ]*$', '', 'g')
            .replace(',', '')
            .regexp_replace('^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS mended_amount
    FROM bill_rows
), rejudged AS (
    SELECT file_id, row_no, arrival, trans_hash, counterparty, main_cat, verdict AS old_verdict,
        CASE WHEN regexp_full_match(mended_amount, '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(mended_amount AS DECIMAL(10, 2)) END AS new_amount,
        CASE WHEN length(mended_time) = 19
            AND try_cast(mended_time AS TIMESTAMP)::VARCHAR = mended_time
            THEN try_cast(mended_time AS TIMESTAMP) END AS new_time,
        CASE
            WHEN new_amount IS NULL THEN 'bad_amount'
            WHEN new_time IS NULL THEN 'bad_time'
            WHEN trans_hash IS NULL THEN 'no_number'
            WHEN length(trade_type) > 32 OR length(payment_method) > 32 OR length(status) > 16
                OR length(counterparty) > 128 THEN 'too_long'
            ELSE 'valid'
        END AS new_verdict
    FROM judged JOIN mended USING (file_id, row_no) JOIN name_labels USING (counterparty)
    WHERE verdict NOT IN ('valid', 'blank')
), replayed AS (
    FROM rejudged WHERE new_verdict = 'valid'
), names AS (
    SELECT name_key(original_name) AS plain_name, arg_min(original_name, (load, place)) AS spelled
    FROM (
        SELECT original_name, 1 AS load, peer_id AS place FROM merchants_after_load
        UNION ALL
        SELECT counterparty, 2, arrival FROM replayed
    )
    GROUP BY plain_name
), transactions AS (
    SELECT trans_hash, min(arrival) AS first_arrival, arg_min(counterparty, arrival) AS counterparty,
        arg_min(new_time, arrival) AS new_time, arg_min(new_amount, arrival) AS new_amount,
        arg_max(main_cat, arrival) FILTER (main_cat IS NOT NULL) AS main_cat
    FROM replayed
    GROUP BY trans_hash
)
SELECT file_id, row_no, old_verdict, new_verdict AS verdict,
    CASE
        WHEN t.trans_hash IS NULL THEN 'rejected'
        WHEN f.trans_hash IS NULL AND arrival = first_arrival THEN 'added'
        ELSE 'duplicate'
    END AS outcome,
    t.trans_hash,
    coalesce(f.trade_time, t.new_time) AS trade_time,
    coalesce(f.amount, t.new_amount) AS amount,
    if(f.trans_hash IS NULL, spelled, f.merchant_name) AS merchant_name,
    coalesce(t.main_cat, f.main_cat) AS main_cat
FROM rejudged r
LEFT JOIN transactions t ON t.trans_hash = if(new_verdict = 'valid', r.trans_hash, NULL)
LEFT JOIN facts_after_load f ON f.trans_hash = t.trans_hash
LEFT JOIN names ON plain_name = name_key(t.counterparty)

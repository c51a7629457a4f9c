WITH records AS (
    SELECT *, regexp_replace(trans_no, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS own
    FROM bill_rows
), runs AS (
    SELECT file_id, row_no, own, field, unnest(regexp_extract_all(text, '[0-9]+')) AS run
    FROM records UNPIVOT (text FOR field IN (product_desc, merchant_order_no, raw_note))
)
SELECT file_id, row_no, field, count(DISTINCT run) AS leaks,
    coalesce(bool_or(run = own), false) AS own_number
FROM runs
WHERE run IN (SELECT own FROM records)
GROUP BY ALL

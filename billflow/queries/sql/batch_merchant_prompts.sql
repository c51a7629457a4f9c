SELECT original_name, count(*) AS merchants,
    (row_number() OVER by_name - 1) // 200 + 1 AS batch_no,
    ((row_number() OVER by_name - 1) % 200 + 1)::INT AS line_no
FROM dim_merchants
GROUP BY original_name
WINDOW by_name AS (ORDER BY original_name)

WITH stated AS (
    SELECT DISTINCT file_id, row_no,
        CASE direction_raw WHEN '收入' THEN 0 WHEN '支出' THEN 1 END AS own
    FROM bill_rows
    WHERE trade_time_raw != ''
)
SELECT file_id, row_no,
    last_value(own IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY row_no) AS direction,
    own IS NULL AND direction IS NOT NULL AS carried
FROM stated

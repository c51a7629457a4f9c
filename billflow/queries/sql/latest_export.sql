WITH picks AS (
    SELECT folder, file_id, file_name, count(*) OVER (PARTITION BY folder) AS candidates
    FROM export_files
    WHERE file_name LIKE '微信支付账单%.xlsx'
    QUALIFY row_number() OVER (
        PARTITION BY folder ORDER BY file_name DESC, arrived_at DESC, file_id DESC
    ) = 1
)
SELECT folder, file_id, file_name, coalesce(candidates, 0) AS candidates
FROM (SELECT DISTINCT folder FROM export_files) LEFT JOIN picks USING (folder)

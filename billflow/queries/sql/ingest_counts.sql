-- uses: judged, first_records
WITH kinds AS (
    SELECT file_id,
        CASE
            WHEN verdict = 'blank' THEN 'blank'
            WHEN verdict != 'valid' THEN 'rejected'
            WHEN trans_hash IN (SELECT trans_hash FROM fact_transactions) THEN 'stored'
            WHEN arrival IN (SELECT arrival FROM first_records) THEN 'new'
            ELSE 'repeated'
        END AS kind
    FROM judged
)
SELECT file_id, count(*) AS processed,
    count(*) FILTER (kind = 'blank') AS blank,
    count(*) FILTER (kind = 'rejected') AS rejected,
    count(*) FILTER (kind = 'stored') AS already_stored,
    count(*) FILTER (kind = 'repeated') AS repeated,
    count(*) FILTER (kind = 'new') AS new_facts
FROM kinds
GROUP BY file_id

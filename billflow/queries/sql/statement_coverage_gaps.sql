-- uses: valid_records
WITH covered AS (
    SELECT DISTINCT folder,
        unnest(generate_series(min(trade_time)::DATE, max(trade_time)::DATE, INTERVAL 1 DAY))::DATE
            AS covered_day
    FROM valid_records
    GROUP BY folder, file_id
)
SELECT folder, covered_day + 1 AS gap_start,
    lead(covered_day) OVER (PARTITION BY folder ORDER BY covered_day) - 1 AS gap_end,
    (gap_end - covered_day)::INT AS days
FROM covered
QUALIFY gap_end > covered_day

-- uses: valid_records
WITH latest AS (
    FROM valid_records QUALIFY arrival = max(arrival) OVER (PARTITION BY trans_hash)
)
SELECT trans_id, file_id, row_no,
    if(f.amount != e.amount, ['amount'], [])
        || if(f.direction IS DISTINCT FROM e.direction, ['direction'], [])
        || if(coalesce(f.status, '') != e.status, ['status'], [])
        || if(f.trade_time != e.trade_time, ['trade_time'], []) AS fields,
    f.amount AS stored_amount, e.amount AS export_amount, e.status AS export_status
FROM fact_transactions f JOIN latest e USING (trans_hash)
WHERE len(fields) > 0

-- uses: labelled_records
SELECT counterparty, file_id, row_no, arrived_at
FROM labelled_records
ANTI JOIN dim_merchants ON name_key(counterparty) = name_key(original_name)
WHERE counterparty != '' AND source != 'rule'
QUALIFY arrival = min(arrival) OVER (PARTITION BY name_key(counterparty))

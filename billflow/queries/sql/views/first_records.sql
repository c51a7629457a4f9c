-- uses: valid_records
SELECT *, count(*) OVER (PARTITION BY trans_hash) AS occurrences
FROM valid_records
QUALIFY arrival = min(arrival) OVER (PARTITION BY trans_hash)

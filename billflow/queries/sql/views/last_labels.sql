-- uses: labelled_records
SELECT trans_hash, arg_max(main_cat, arrival) FILTER (main_cat IS NOT NULL) AS main_cat
FROM labelled_records
GROUP BY trans_hash

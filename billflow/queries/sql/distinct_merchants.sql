SELECT original_name, count(*) AS merchants FROM dim_merchants GROUP BY original_name

SELECT a.peer_id AS a, b.peer_id AS b
FROM dim_merchants a
JOIN dim_merchants b
    ON contains(a.original_name, b.original_name) OR contains(b.original_name, a.original_name)
WHERE length(a.original_name) >= 3 AND length(b.original_name) >= 3

-- uses: labelled_facts
SELECT trade_month, count(*) AS facts, sum(amount)::DECIMAL(20, 2) AS total_amount,
    count(DISTINCT m.peer_id) AS merchants, count(main_cat) AS categorised,
    min(trade_time) AS first_time, max(trade_time) AS last_time
FROM labelled_facts f LEFT JOIN dim_merchants m ON m.peer_id = f.peer_id
GROUP BY trade_month

-- uses: added_facts
SELECT trans_hash, trans_id, file_id, row_no, trade_time, amount, direction, peer_id
FROM added_facts

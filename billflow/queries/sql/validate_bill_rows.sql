-- uses: judged
SELECT file_id, row_no, verdict, trade_time, amount, direction, trans_hash
FROM judged WHERE verdict = 'valid'
UNION ALL
SELECT file_id, row_no, verdict, NULL, NULL, NULL, NULL FROM judged WHERE verdict != 'valid'

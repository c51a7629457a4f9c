WITH RECURSIVE links AS (
    SELECT DISTINCT a.file_id AS a, b.file_id AS b
    FROM bill_rows a JOIN bill_rows b USING (trans_no)
    WHERE trans_no != ''
), reach(file_id, other) AS (
    SELECT file_id, file_id FROM bill_rows
    UNION
    SELECT file_id, b FROM reach JOIN links ON a = other
), chains AS (
    SELECT file_id, min(other) AS chain_id, count(*) AS chain_files FROM reach GROUP BY file_id
), numbers AS (
    SELECT chain_id, count(DISTINCT nullif(trans_no, '')) AS chain_numbers
    FROM bill_rows JOIN chains USING (file_id)
    GROUP BY chain_id
)
SELECT file_id, chain_id, chain_files, chain_numbers FROM chains JOIN numbers USING (chain_id)

-- uses: facts_after_load, added_facts, carried_directions
SELECT f.* REPLACE (coalesce(c.direction, f.direction) AS direction)
FROM facts_after_load f
LEFT JOIN added_facts a ON a.trans_id = f.trans_id
LEFT JOIN carried_directions c ON c.file_id = a.file_id AND c.row_no = a.row_no

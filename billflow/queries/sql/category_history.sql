-- uses: labelled_facts, winning_fixes, labelled_records, first_records
WITH fixed AS (
    SELECT trans_id, fix_id, main_cat FROM winning_fixes LEFT JOIN dim_categories USING (category_id)
), given AS (
    SELECT trans_hash, arg_max(main_cat, arrival) AS main_cat, arg_max(file_id, arrival) AS file_id
    FROM labelled_records
    WHERE main_cat IS NOT NULL
    GROUP BY trans_hash
), labels AS (
    SELECT trans_hash, x.fix_id, g.file_id, if(f.trans_id IS NULL, 2, 0) AS first_commit,
        f.main_cat AS stored,
        if(x.fix_id IS NULL, stored, x.main_cat) AS corrected,
        coalesce(g.main_cat, corrected) AS loaded,
        if(x.fix_id IS NULL, loaded, corrected) AS restored
    FROM labelled_facts f
    FULL JOIN first_records USING (trans_hash)
    LEFT JOIN fixed x ON x.trans_id = f.trans_id
    LEFT JOIN given g USING (trans_hash)
), changes AS (
    SELECT *, [stored, corrected, loaded, restored][number + 1] AS main_cat
    FROM labels, unnest(range(first_commit, 4)) AS commits(number)
    QUALIFY number = first_commit
        OR main_cat IS DISTINCT FROM lag(main_cat) OVER (PARTITION BY trans_hash ORDER BY number)
)
SELECT trans_hash, number::INT AS valid_from,
    lead(number::INT) OVER (PARTITION BY trans_hash ORDER BY number) AS valid_to,
    main_cat,
    if(number IN (1, 3), fix_id, NULL) AS fix_id,
    if(number = 2, file_id, NULL) AS file_id
FROM changes

-- uses: answers
WITH asked AS (
    SELECT merchant_name, max(main_cat) FILTER (is_latest) AS answer,
        count(DISTINCT main_cat) AS different_answers
    FROM answers
    GROUP BY merchant_name
), ruled AS (
    SELECT merchant_name, arg_min(main_cat, rule_rank) AS main_cat
    FROM asked JOIN keyword_rules ON contains(merchant_name, keyword)
    GROUP BY merchant_name
)
SELECT coalesce(main_cat, 'none') AS rule_label, coalesce(answer, 'none') AS model_label,
    count(*) AS names, count(*) FILTER (different_answers > 1) AS unstable_names
FROM asked LEFT JOIN ruled USING (merchant_name)
GROUP BY ALL

SELECT keyword,
    first(main_cat ORDER BY conflict_rank, rule_rank) AS main_cat,
    first(rule_rank ORDER BY conflict_rank, rule_rank) AS rule_rank,
    count(DISTINCT main_cat) AS categories, count(*) AS entries
FROM keyword_rules JOIN taxonomy USING (main_cat)
GROUP BY keyword

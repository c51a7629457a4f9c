SELECT rule_rank, keyword, r.main_cat AS old_main_cat, coalesce(p.main_cat, r.main_cat) AS main_cat,
    p.main_cat IS NOT NULL AS matched
FROM keyword_rules r
LEFT JOIN (SELECT *, unnest(patterns) AS fragment FROM taxonomy) p ON contains(keyword, fragment)
QUALIFY row_number() OVER (
    PARTITION BY rule_rank ORDER BY pattern_rank NULLS LAST, conflict_rank
) = 1

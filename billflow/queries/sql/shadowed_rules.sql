SELECT r.rule_rank, r.keyword, s.rule_rank AS shadow_rank, s.keyword AS shadow_keyword,
    r.main_cat != s.main_cat AS changes_label
FROM keyword_rules r
JOIN keyword_rules s ON s.rule_rank < r.rule_rank AND contains(r.keyword, s.keyword)
QUALIFY s.rule_rank = min(s.rule_rank) OVER (PARTITION BY r.rule_rank)

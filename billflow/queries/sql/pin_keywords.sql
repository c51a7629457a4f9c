WITH pins AS (
    SELECT keyword, arg_max(main_cat, pin_id) AS main_cat
    FROM keyword_pins SEMI JOIN taxonomy USING (main_cat)
    GROUP BY keyword
)
SELECT keyword, main_cat, false AS pinned FROM keyword_rules ANTI JOIN pins USING (keyword)
UNION
SELECT keyword, main_cat, true FROM pins

-- uses: reaching_fixes
SELECT * FROM reaching_fixes QUALIFY fix_id = max(fix_id) OVER (PARTITION BY trans_id)

-- uses: facts_after_load
SELECT * FROM facts_after_load

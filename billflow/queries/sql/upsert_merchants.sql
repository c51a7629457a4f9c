-- uses: merchants_after_load
SELECT * FROM merchants_after_load

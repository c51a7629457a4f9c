-- uses: matched_merchants
SELECT * FROM matched_merchants

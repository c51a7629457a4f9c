-- uses: labelled_facts
SELECT direction, main_cat, sum(amount)::DECIMAL(20, 2) AS total, count(*) AS transaction_count,
    sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY direction), 0)::DOUBLE
        AS share,
    rank() OVER (PARTITION BY direction ORDER BY sum(amount) DESC)::INT AS position
FROM labelled_facts
WHERE main_cat IS NOT NULL
GROUP BY direction, main_cat

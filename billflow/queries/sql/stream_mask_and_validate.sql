-- uses: judged
SELECT folder, verdict, count(*) AS records,
    sum(if(verdict = 'valid', amount, NULL))::DECIMAL(20, 2) AS amount
FROM judged
GROUP BY folder, verdict

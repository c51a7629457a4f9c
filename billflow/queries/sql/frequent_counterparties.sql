SELECT counterparty, count(*) AS records, sum(count(*)) OVER ()::BIGINT AS total_records
FROM bill_rows
WHERE counterparty != ''
GROUP BY counterparty
QUALIFY records * 200 >= total_records

-- Wei leaving reported scam addresses per category and month.
WITH listed AS (
    SELECT DISTINCT category, address FROM scam_reports WHERE address IS NOT NULL
)
SELECT s.category,
       strftime(DATE '1970-01-01' + CAST(floor(t.block_timestamp / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) AS outflows, sum(t.value) AS total_value, count(DISTINCT t.to_address) AS recipients
FROM eth_transactions t JOIN listed s ON t.from_address = s.address
WHERE t.value IS NOT NULL AND t.block_timestamp IS NOT NULL
GROUP BY 1, 2

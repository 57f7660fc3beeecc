-- Monthly wei received per scam category.
WITH listed AS (
    SELECT DISTINCT id, category, status, address FROM scam_reports WHERE address IS NOT NULL
)
SELECT s.category,
       strftime(date_trunc('month', DATE '1970-01-01' + CAST(floor(t.block_timestamp / 86400) AS INTEGER)), '%m/%Y') AS month,
       sum(t.value) AS total_value
FROM eth_transactions t JOIN listed s ON t.to_address = s.address
WHERE t.value IS NOT NULL AND t.gas_price IS NOT NULL AND t.block_timestamp IS NOT NULL
GROUP BY 1, 2

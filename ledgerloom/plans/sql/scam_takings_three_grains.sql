-- Scam takings at three grains: category, category and month, category, status and month.
WITH listed AS (
    SELECT DISTINCT id, category, status, address FROM scam_reports WHERE address IS NOT NULL
), credited AS (
    SELECT s.category, s.status,
           strftime(DATE '1970-01-01' + CAST(floor(t.block_timestamp / 86400) AS INTEGER), '%m/%Y') AS month,
           t.value
    FROM eth_transactions t JOIN listed s ON t.to_address = s.address
    WHERE t.value IS NOT NULL AND t.gas_price IS NOT NULL AND t.block_timestamp IS NOT NULL
)
SELECT 'category' AS grain, category, CAST(NULL AS VARCHAR) AS status, CAST(NULL AS VARCHAR) AS month, sum(value) AS total_value
FROM credited GROUP BY category
UNION ALL
SELECT 'category_month', category, NULL, month, sum(value) FROM credited GROUP BY category, month
UNION ALL
SELECT 'category_status_month', category, status, month, sum(value) FROM credited GROUP BY category, status, month

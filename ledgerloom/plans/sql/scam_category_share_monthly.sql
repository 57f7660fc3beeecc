-- Each scam category's share of a month's scam takings.
WITH listed AS (
    SELECT DISTINCT id, category, status, address FROM scam_reports WHERE address IS NOT NULL
), monthly AS (
    SELECT s.category,
           strftime(DATE '1970-01-01' + CAST(floor(t.block_timestamp / 86400) AS INTEGER), '%m/%Y') AS month,
           sum(t.value) AS total_value
    FROM eth_transactions t JOIN listed s ON t.to_address = s.address
    WHERE t.value IS NOT NULL AND t.gas_price IS NOT NULL AND t.block_timestamp IS NOT NULL
    GROUP BY 1, 2
), totals AS (
    SELECT *, CAST(sum(total_value) OVER (PARTITION BY month) AS DECIMAL(38,0)) AS month_total FROM monthly
)
SELECT category, month, total_value, month_total,
       CASE WHEN month_total <> 0 THEN CAST(CAST(total_value AS VARCHAR) AS DOUBLE) / CAST(CAST(month_total AS VARCHAR) AS DOUBLE) END AS share
FROM totals

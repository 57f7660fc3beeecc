-- First and last month with scam takings, active months and total, per category and status.
WITH listed AS (
    SELECT DISTINCT id, category, status, address FROM scam_reports WHERE address IS NOT NULL
), monthly AS (
    SELECT s.category, s.status,
           date_trunc('month', DATE '1970-01-01' + CAST(floor(t.block_timestamp / 86400) AS INTEGER)) AS m,
           sum(t.value) AS total_value
    FROM eth_transactions t JOIN listed s ON t.to_address = s.address
    WHERE t.value IS NOT NULL AND t.gas_price IS NOT NULL AND t.block_timestamp IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT category, status, strftime(min(m), '%m/%Y') AS first_month, strftime(max(m), '%m/%Y') AS last_month,
       count(*) AS active_months, sum(total_value) AS total_value
FROM monthly GROUP BY category, status

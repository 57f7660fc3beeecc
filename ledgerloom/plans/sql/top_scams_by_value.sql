-- Fifteen (report, category) pairs by wei received at their listed addresses.
WITH listed AS (
    SELECT DISTINCT id, category, address FROM scam_reports WHERE address IS NOT NULL
), totals AS (
    SELECT s.id AS scam_id, s.category, sum(t.value) AS total_value
    FROM eth_transactions t JOIN listed s ON t.to_address = s.address
    WHERE t.to_address IS NOT NULL AND t.value IS NOT NULL AND t.block_timestamp IS NOT NULL
    GROUP BY s.id, s.category
), top AS (
    SELECT * FROM totals ORDER BY total_value DESC, scam_id ASC, category ASC LIMIT 15
)
SELECT scam_id, category, total_value, CAST(dense_rank() OVER (ORDER BY total_value DESC) AS INTEGER) AS rank
FROM top

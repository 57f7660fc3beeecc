-- Highest and lowest months of scam takings per category and status; ties to the earliest month.
WITH listed AS (
    SELECT DISTINCT id, category, status, address FROM scam_reports WHERE address IS NOT NULL
), monthly AS (
    SELECT s.category, s.status,
           date_trunc('month', DATE '1970-01-01' + CAST(floor(t.block_timestamp / 86400) AS INTEGER)) AS m,
           sum(t.value) AS total_value
    FROM eth_transactions t JOIN listed s ON t.to_address = s.address
    WHERE t.value IS NOT NULL AND t.gas_price IS NOT NULL AND t.block_timestamp IS NOT NULL
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY category, status ORDER BY total_value DESC, m ASC) AS hi,
           row_number() OVER (PARTITION BY category, status ORDER BY total_value ASC, m ASC) AS lo
    FROM monthly
)
SELECT p.category, p.status, strftime(p.m, '%m/%Y') AS peak_month, p.total_value AS peak_value,
       strftime(l.m, '%m/%Y') AS low_month, l.total_value AS low_value
FROM ranked p JOIN ranked l
  ON p.category = l.category AND p.status IS NOT DISTINCT FROM l.status AND p.hi = 1 AND l.lo = 1

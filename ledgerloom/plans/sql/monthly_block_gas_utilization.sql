-- Per UTC month: distinct blocks, empty blocks, mean gas fullness and mean size.
-- Fullness ratios are exact decimals rounded half up at 18 places, summed exactly.
WITH b AS (
    SELECT DISTINCT ON (hash) * FROM eth_blocks
), r AS (
    SELECT *,
           CASE WHEN gas_limit <> 0 THEN
               (CAST(gas_used AS HUGEINT) * 2000000000000000000 + gas_limit) // (2 * CAST(gas_limit AS HUGEINT))
           END AS q
    FROM b
)
SELECT strftime(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) AS blocks, count(*) FILTER (WHERE transaction_count = 0) AS empty_blocks,
       CAST(CAST(sum(q) AS VARCHAR) || 'e-18' AS DOUBLE) / count(q) AS avg_utilization,
       avg(size) AS avg_size
FROM r GROUP BY 1

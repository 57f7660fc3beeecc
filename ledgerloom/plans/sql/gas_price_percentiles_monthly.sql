-- Exact nearest-rank 10th, 50th and 90th percentile gas price per UTC month.
WITH r AS (
    SELECT strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%m/%Y') AS month, gas_price
    FROM eth_transactions WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL
), o AS (
    SELECT month, gas_price, row_number() OVER (PARTITION BY month ORDER BY gas_price) AS pos,
           count(*) OVER (PARTITION BY month) AS n
    FROM r
)
SELECT month,
       min(gas_price) FILTER (WHERE pos = CAST(ceil(0.1 * n) AS BIGINT)) AS p10,
       min(gas_price) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       min(gas_price) FILTER (WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS p90,
       max(n) AS n
FROM o GROUP BY month

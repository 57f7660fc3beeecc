-- Rows paying over a hundred times their month's nearest-rank median gas price.
WITH r AS (
    SELECT hash, gas_price,
           strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%m/%Y') AS month
    FROM eth_transactions WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL
), o AS (
    SELECT month, gas_price, row_number() OVER (PARTITION BY month ORDER BY gas_price) AS pos,
           count(*) OVER (PARTITION BY month) AS n
    FROM r
), med AS (
    SELECT month, min(gas_price) FILTER (WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS month_p50 FROM o GROUP BY month
)
SELECT r.hash, r.month, r.gas_price, m.month_p50,
       CASE WHEN m.month_p50 <> 0 THEN r.gas_price / m.month_p50 END AS ratio
FROM r JOIN med m ON m.month = r.month
WHERE CAST(r.gas_price AS DECIMAL(38,0)) > CAST(m.month_p50 AS DECIMAL(38,0)) * 100

-- Unweighted mean gas price per UTC month.
SELECT strftime(date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)), '%m/%Y') AS month,
       CAST(CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS VARCHAR) AS DOUBLE) / count(*) AS avg_gas_price
FROM eth_transactions
WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1

-- Gas limit times gas price, summed exactly per UTC month.
SELECT strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) AS tx_count,
       CAST(sum(CAST(gas AS DECIMAL(38,0)) * CAST(gas_price AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_fee_ceiling,
       CAST(CAST(sum(CAST(gas AS DECIMAL(38,0)) * CAST(gas_price AS DECIMAL(38,0))) AS VARCHAR) AS DOUBLE) / count(*) AS avg_fee_ceiling
FROM eth_transactions
WHERE gas IS NOT NULL AND gas_price IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1

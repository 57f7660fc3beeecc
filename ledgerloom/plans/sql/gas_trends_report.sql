-- Monthly mean gas price of all transactions beside monthly mean gas of contract calls.
SELECT 'gas_price' AS series,
       strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%m/%Y') AS month,
       CAST(CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS VARCHAR) AS DOUBLE) / count(*) AS avg
FROM eth_transactions
WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 2
UNION ALL
SELECT 'contract_gas',
       strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%m/%Y'),
       CAST(CAST(sum(CAST(gas AS DECIMAL(38,0))) AS VARCHAR) AS DOUBLE) / count(*)
FROM eth_transactions
WHERE gas IS NOT NULL AND gas_price IS NOT NULL AND block_timestamp IS NOT NULL
  AND to_address IN (SELECT address FROM eth_contracts WHERE address IS NOT NULL)
GROUP BY 2

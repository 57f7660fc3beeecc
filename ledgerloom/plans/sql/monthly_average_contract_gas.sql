-- Mean gas limit of transactions sent to listed contracts, per UTC month.
SELECT strftime(date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)), '%m/%Y') AS month,
       CAST(CAST(sum(CAST(gas AS DECIMAL(38,0))) AS VARCHAR) AS DOUBLE) / count(*) AS avg_gas
FROM eth_transactions
WHERE gas IS NOT NULL AND gas_price IS NOT NULL AND block_timestamp IS NOT NULL
  AND to_address IN (SELECT address FROM eth_contracts WHERE address IS NOT NULL)
GROUP BY 1

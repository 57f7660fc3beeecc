-- Calls, wei received, mean gas and distinct callers per listed contract and month.
SELECT to_address AS address,
       strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) AS calls, coalesce(sum(value), CAST(0 AS DECIMAL(38,0))) AS total_value,
       CAST(CAST(sum(CAST(gas AS DECIMAL(38,0))) AS VARCHAR) AS DOUBLE) / count(gas) AS avg_gas,
       count(DISTINCT from_address) AS callers
FROM eth_transactions
WHERE block_timestamp IS NOT NULL AND to_address IN (SELECT address FROM eth_contracts WHERE address IS NOT NULL)
GROUP BY 1, 2

-- Mean gas per call of the ten most-paid contracts against all contract calls.
WITH totals AS (
    SELECT to_address AS address, sum(value) AS total_value
    FROM eth_transactions
    WHERE to_address IS NOT NULL AND value IS NOT NULL AND block_number IS NOT NULL
      AND to_address IN (SELECT address FROM eth_contracts WHERE address IS NOT NULL)
    GROUP BY to_address
), top AS (
    SELECT * FROM totals ORDER BY total_value DESC, address ASC LIMIT 10
), ranked AS (
    SELECT address, CAST(dense_rank() OVER (ORDER BY total_value DESC) AS INTEGER) AS rank FROM top
), calls AS (
    SELECT to_address, gas FROM eth_transactions
    WHERE gas IS NOT NULL AND gas_price IS NOT NULL AND block_timestamp IS NOT NULL
      AND to_address IN (SELECT address FROM eth_contracts WHERE address IS NOT NULL)
), per AS (
    SELECT to_address, CAST(CAST(sum(CAST(gas AS DECIMAL(38,0))) AS VARCHAR) AS DOUBLE) / count(*) AS avg_gas FROM calls GROUP BY to_address
), overall AS (
    SELECT CAST(CAST(sum(CAST(gas AS DECIMAL(38,0))) AS VARCHAR) AS DOUBLE) / count(*) AS overall_avg_gas FROM calls
)
SELECT r.address, r.rank, p.avg_gas, o.overall_avg_gas, p.avg_gas > o.overall_avg_gas AS above_average
FROM ranked r LEFT JOIN per p ON p.to_address = r.address CROSS JOIN overall o

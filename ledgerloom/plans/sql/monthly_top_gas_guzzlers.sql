-- Per UTC month, the ten listed contracts offered the most gas, with their share of contract gas.
WITH c AS (
    SELECT to_address AS address,
           strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%m/%Y') AS month,
           sum(CAST(gas AS DECIMAL(38,0))) AS total_gas, count(*) AS calls
    FROM eth_transactions
    WHERE gas IS NOT NULL AND gas_price IS NOT NULL AND block_timestamp IS NOT NULL
      AND to_address IN (SELECT address FROM eth_contracts WHERE address IS NOT NULL)
    GROUP BY 1, 2
), r AS (
    SELECT *, CAST(CAST(total_gas AS VARCHAR) AS DOUBLE)
                  / CAST(CAST(sum(total_gas) OVER (PARTITION BY month) AS VARCHAR) AS DOUBLE) AS gas_share,
           CAST(rank() OVER (PARTITION BY month ORDER BY total_gas DESC) AS INTEGER) AS rank
    FROM c
)
SELECT month, address, total_gas, calls, gas_share, rank FROM r WHERE rank <= 10

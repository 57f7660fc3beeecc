-- The four monthly series side by side, means rounded to 2 decimals with halves to even
-- (rounded on their shortest decimal text, as the reports print them).
WITH base AS (
    SELECT date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)) AS m,
           count(*) AS tx_count,
           CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(value) AS avg_value,
           CAST(CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS VARCHAR) AS DOUBLE) / count(gas_price) AS avg_gas_price
    FROM eth_transactions WHERE block_timestamp IS NOT NULL GROUP BY 1
), cg AS (
    SELECT date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)) AS m,
           CAST(CAST(sum(CAST(gas AS DECIMAL(38,0))) AS VARCHAR) AS DOUBLE) / count(*) AS avg_contract_gas
    FROM eth_transactions
    WHERE gas IS NOT NULL AND gas_price IS NOT NULL AND block_timestamp IS NOT NULL
      AND to_address IN (SELECT address FROM eth_contracts WHERE address IS NOT NULL)
    GROUP BY 1
)
SELECT strftime(b.m, '%m/%Y') AS month, CAST(b.m AS DATE) AS month_start, b.tx_count,
       CAST(CAST(round_even(CAST(CAST(b.avg_value AS VARCHAR) AS DECIMAL(38,10)), 2) AS VARCHAR) AS DOUBLE) AS avg_value, CAST(CAST(round_even(CAST(CAST(b.avg_gas_price AS VARCHAR) AS DECIMAL(38,10)), 2) AS VARCHAR) AS DOUBLE) AS avg_gas_price,
       CAST(CAST(round_even(CAST(CAST(cg.avg_contract_gas AS VARCHAR) AS DECIMAL(38,10)), 2) AS VARCHAR) AS DOUBLE) AS avg_contract_gas
FROM base b LEFT JOIN cg ON cg.m = b.m

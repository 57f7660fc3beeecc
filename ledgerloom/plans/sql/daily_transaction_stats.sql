-- Per UTC day: rows, wei moved and mean gas price.
SELECT DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER) AS day,
       count(*) AS tx_count, coalesce(sum(value), CAST(0 AS DECIMAL(38,0))) AS total_value,
       CAST(CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS VARCHAR) AS DOUBLE) / count(gas_price) AS avg_gas_price
FROM eth_transactions
WHERE block_timestamp IS NOT NULL
GROUP BY 1

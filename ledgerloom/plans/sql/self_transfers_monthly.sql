-- Self-transfers per UTC month.
SELECT strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) AS tx_count, coalesce(sum(value), CAST(0 AS DECIMAL(38,0))) AS total_value,
       count(DISTINCT from_address) AS addresses
FROM eth_transactions
WHERE block_timestamp IS NOT NULL AND from_address IS NOT NULL AND from_address = to_address
GROUP BY 1

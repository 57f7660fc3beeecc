-- Monthly volume, value moved, zero-value rows, creations and distinct participants.
SELECT strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) AS tx_count, coalesce(sum(value), CAST(0 AS DECIMAL(38,0))) AS total_value,
       count(*) FILTER (WHERE value = 0) AS zero_value_count,
       count(*) FILTER (WHERE to_address IS NULL) AS creations,
       count(DISTINCT from_address) AS senders, count(DISTINCT to_address) AS recipients
FROM eth_transactions
WHERE block_timestamp IS NOT NULL
GROUP BY 1

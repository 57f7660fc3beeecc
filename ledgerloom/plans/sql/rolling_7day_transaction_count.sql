-- Rows per active UTC day and over the seven days ending on it.
WITH daily AS (
    SELECT DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER) AS day, count(*) AS tx_count
    FROM eth_transactions WHERE block_timestamp IS NOT NULL GROUP BY 1
)
SELECT d.day, d.tx_count,
       (SELECT CAST(sum(e.tx_count) AS BIGINT) FROM daily e WHERE e.day BETWEEN d.day - 6 AND d.day) AS tx_count_7d
FROM daily d

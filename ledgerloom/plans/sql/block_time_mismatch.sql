-- Transaction rows whose timestamp differs from their block's.
WITH b AS (SELECT DISTINCT ON (hash) hash, timestamp FROM eth_blocks)
SELECT t.hash, t.block_hash, t.block_timestamp, b.timestamp AS block_time, t.block_timestamp - b.timestamp AS skew_seconds
FROM eth_transactions t JOIN b ON t.block_hash = b.hash
WHERE t.block_timestamp IS NOT NULL AND t.block_timestamp <> b.timestamp

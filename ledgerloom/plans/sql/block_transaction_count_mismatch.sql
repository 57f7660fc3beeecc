-- Blocks whose stated transaction count differs from the distinct hashes held.
WITH b AS (SELECT DISTINCT ON (hash) number, hash, transaction_count FROM eth_blocks),
held AS (SELECT block_hash, count(DISTINCT hash) AS counted FROM eth_transactions WHERE block_hash IS NOT NULL GROUP BY block_hash)
SELECT b.number, b.hash, b.transaction_count, coalesce(h.counted, 0) AS counted,
       coalesce(h.counted, 0) - b.transaction_count AS diff
FROM b LEFT JOIN held h ON h.block_hash = b.hash
WHERE coalesce(h.counted, 0) <> b.transaction_count

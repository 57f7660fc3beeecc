-- One block per height: named as a parent first, then earliest, then smallest hash.
WITH b AS (
    SELECT DISTINCT ON (hash) * FROM eth_blocks
), p AS (
    SELECT DISTINCT parent_hash FROM eth_blocks WHERE parent_hash IS NOT NULL
), flagged AS (
    SELECT b.*, p.parent_hash IS NOT NULL AS is_parent,
           count(*) OVER (PARTITION BY b.number) AS hashes,
           row_number() OVER (PARTITION BY b.number ORDER BY (p.parent_hash IS NOT NULL) DESC,
                              b.timestamp ASC NULLS FIRST, b.hash ASC) AS rn
    FROM b LEFT JOIN p ON b.hash = p.parent_hash
)
SELECT number, hash, miner, size, timestamp, transaction_count, hashes > 1 AS orphaned FROM flagged WHERE rn = 1

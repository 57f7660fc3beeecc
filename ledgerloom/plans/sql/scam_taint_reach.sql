-- Addresses within three value-carrying hops of a reported scam address.
WITH RECURSIVE e AS (
    SELECT DISTINCT from_address AS src, to_address AS dst FROM eth_transactions
    WHERE from_address IS NOT NULL AND to_address IS NOT NULL AND value > 0
), walk(address, hop) AS (
    SELECT DISTINCT address, 0 FROM scam_reports WHERE address IS NOT NULL
    UNION
    SELECT e.dst, w.hop + 1 FROM walk w JOIN e ON e.src = w.address WHERE w.hop < 3
)
SELECT address, CAST(min(hop) AS INTEGER) AS hop FROM walk GROUP BY address

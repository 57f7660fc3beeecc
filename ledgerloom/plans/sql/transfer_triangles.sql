-- Directed three-address cycles, written with the smallest address first.
WITH e AS (
    SELECT from_address AS src, to_address AS dst, count(*) AS w FROM eth_transactions
    WHERE from_address IS NOT NULL AND to_address IS NOT NULL AND from_address <> to_address
    GROUP BY 1, 2
)
SELECT e1.src AS address_a, e1.dst AS address_b, e2.dst AS address_c, e1.w + e2.w + e3.w AS edge_tx
FROM e e1 JOIN e e2 ON e2.src = e1.dst JOIN e e3 ON e3.src = e2.dst AND e3.dst = e1.src
WHERE e1.src < e1.dst AND e1.src < e2.dst AND e1.dst <> e2.dst

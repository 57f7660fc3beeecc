-- Weakly connected groups of addresses, labelled by their smallest address.
WITH RECURSIVE nodes AS (
    SELECT from_address AS n FROM eth_transactions WHERE from_address IS NOT NULL
    UNION
    SELECT to_address FROM eth_transactions WHERE to_address IS NOT NULL
), e AS (
    SELECT from_address AS a, to_address AS b FROM eth_transactions
    WHERE from_address IS NOT NULL AND to_address IS NOT NULL AND from_address <> to_address
    UNION
    SELECT to_address, from_address FROM eth_transactions
    WHERE from_address IS NOT NULL AND to_address IS NOT NULL AND from_address <> to_address
), reach(n, r) AS (
    SELECT n, n FROM nodes
    UNION
    SELECT reach.n, e.b FROM reach JOIN e ON e.a = reach.r
), labelled AS (
    SELECT n, min(r) AS component FROM reach GROUP BY n
)
SELECT n AS address, component, count(*) OVER (PARTITION BY component) AS component_size FROM labelled

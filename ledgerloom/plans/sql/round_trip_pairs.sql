-- Unordered address pairs with value sent both ways.
WITH r AS (
    SELECT least(from_address, to_address) AS address_a, greatest(from_address, to_address) AS address_b,
           from_address < to_address AS ab, value
    FROM eth_transactions
    WHERE from_address IS NOT NULL AND to_address IS NOT NULL AND value IS NOT NULL AND from_address <> to_address
)
SELECT address_a, address_b, count(*) FILTER (WHERE ab) AS tx_ab, count(*) FILTER (WHERE NOT ab) AS tx_ba,
       coalesce(sum(value) FILTER (WHERE ab), CAST(0 AS DECIMAL(38,0))) AS value_ab,
       coalesce(sum(value) FILTER (WHERE NOT ab), CAST(0 AS DECIMAL(38,0))) AS value_ba
FROM r GROUP BY 1, 2
HAVING count(*) FILTER (WHERE ab) > 0 AND count(*) FILTER (WHERE NOT ab) > 0

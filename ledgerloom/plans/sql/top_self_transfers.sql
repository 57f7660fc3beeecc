-- Ten addresses sending the most wei to themselves.
WITH totals AS (
    SELECT from_address, sum(value) AS total_value
    FROM eth_transactions
    WHERE from_address IS NOT NULL AND from_address = to_address AND value IS NOT NULL
    GROUP BY from_address
), top AS (
    SELECT * FROM totals ORDER BY total_value DESC, from_address ASC LIMIT 10
)
SELECT from_address, from_address AS to_address, total_value,
       CAST(dense_rank() OVER (ORDER BY total_value DESC) AS INTEGER) AS rank
FROM top

-- Ten listed contracts receiving the most wei, dense-ranked after the cut.
WITH totals AS (
    SELECT to_address AS address, sum(value) AS total_value
    FROM eth_transactions
    WHERE to_address IS NOT NULL AND value IS NOT NULL AND block_number IS NOT NULL
      AND to_address IN (SELECT address FROM eth_contracts WHERE address IS NOT NULL)
    GROUP BY to_address
), top AS (
    SELECT * FROM totals ORDER BY total_value DESC, address ASC LIMIT 10
)
SELECT address, total_value, CAST(dense_rank() OVER (ORDER BY total_value DESC) AS INTEGER) AS rank
FROM top

-- The hundred addresses that sent the most wei.
WITH t AS (
    SELECT from_address, sum(value) AS total_value, count(*) AS tx_count FROM eth_transactions
    WHERE from_address IS NOT NULL AND value IS NOT NULL GROUP BY from_address
), top AS (SELECT * FROM t ORDER BY total_value DESC, from_address LIMIT 100)
SELECT from_address, total_value, tx_count, CAST(dense_rank() OVER (ORDER BY total_value DESC) AS INTEGER) AS rank FROM top

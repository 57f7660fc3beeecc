-- The hundred busiest recipients with distinct senders and a contract flag.
WITH t AS (
    SELECT to_address AS address, count(*) AS tx_count, count(DISTINCT from_address) AS distinct_senders
    FROM eth_transactions WHERE to_address IS NOT NULL GROUP BY to_address
), top AS (SELECT * FROM t ORDER BY tx_count DESC, address LIMIT 100)
SELECT address, tx_count, distinct_senders,
       address IN (SELECT address FROM eth_contracts WHERE address IS NOT NULL) AS is_contract,
       CAST(dense_rank() OVER (ORDER BY tx_count DESC) AS INTEGER) AS rank
FROM top

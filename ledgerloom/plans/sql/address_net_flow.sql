-- Wei received, sent and net per address.
WITH sides AS (
    SELECT to_address AS address, value AS received, CAST(0 AS DECIMAL(38,0)) AS sent, 1 AS tx_in, 0 AS tx_out
    FROM eth_transactions WHERE value IS NOT NULL AND to_address IS NOT NULL
    UNION ALL
    SELECT from_address, CAST(0 AS DECIMAL(38,0)), value, 0, 1
    FROM eth_transactions WHERE value IS NOT NULL AND from_address IS NOT NULL
)
SELECT address, sum(received) AS received, sum(sent) AS sent, sum(received) - sum(sent) AS net,
       CAST(sum(tx_in) AS BIGINT) AS tx_in, CAST(sum(tx_out) AS BIGINT) AS tx_out
FROM sides GROUP BY address

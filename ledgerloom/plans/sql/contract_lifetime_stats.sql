-- Deployment block time and first and last call per listed contract.
WITH c AS (SELECT address, min(block_number) AS bn FROM eth_contracts WHERE address IS NOT NULL GROUP BY address),
bt AS (SELECT number, min(timestamp) AS ts FROM eth_blocks GROUP BY number),
calls AS (
    SELECT to_address, min(block_timestamp) AS first_call, max(block_timestamp) AS last_call, count(*) AS calls
    FROM eth_transactions WHERE block_timestamp IS NOT NULL AND to_address IS NOT NULL GROUP BY to_address
)
SELECT c.address, bt.ts AS deployed_at, k.first_call, k.last_call, coalesce(k.calls, 0) AS calls
FROM c LEFT JOIN bt ON bt.number = c.bn LEFT JOIN calls k ON k.to_address = c.address

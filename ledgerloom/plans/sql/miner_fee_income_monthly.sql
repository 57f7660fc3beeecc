-- Fees (gas used times gas price) per miner and month of block time.
WITH offers AS (
    SELECT DISTINCT hash, block_hash, gas_price FROM eth_transactions WHERE gas_price IS NOT NULL
), used AS (
    SELECT DISTINCT transaction_hash, gas_used FROM eth_receipts WHERE gas_used IS NOT NULL
), mined AS (
    SELECT DISTINCT hash, miner, timestamp FROM eth_blocks WHERE miner IS NOT NULL
), fees AS (
    SELECT strftime(DATE '1970-01-01' + CAST(floor(m.timestamp / 86400) AS INTEGER), '%m/%Y') AS month, m.miner, count(*) AS transactions,
           sum(CAST(o.gas_price AS DECIMAL(19, 0)) * CAST(u.gas_used AS DECIMAL(19, 0))) AS total_fees
    FROM offers o JOIN used u ON u.transaction_hash = o.hash JOIN mined m ON m.hash = o.block_hash
    GROUP BY 1, 2
)
SELECT month, miner, transactions, CAST(total_fees AS DECIMAL(38, 0)) AS total_fees,
       CAST(total_fees AS DOUBLE) / nullif(CAST(sum(total_fees) OVER (PARTITION BY month) AS DOUBLE), 0) AS share
FROM fees

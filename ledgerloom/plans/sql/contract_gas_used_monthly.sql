-- Gas used by calls of listed contracts, per contract and month.
WITH used AS (
    SELECT DISTINCT transaction_hash, gas_used FROM eth_receipts WHERE gas_used IS NOT NULL
)
SELECT t.to_address AS address, strftime(DATE '1970-01-01' + CAST(floor(t.block_timestamp / 86400) AS INTEGER), '%m/%Y') AS month, count(*) AS calls,
       CAST(sum(u.gas_used) AS DECIMAL(38, 0)) AS total_gas_used, CAST(sum(u.gas_used) AS DOUBLE) / count(*) AS avg_gas_used
FROM eth_transactions t JOIN used u ON u.transaction_hash = t.hash
WHERE t.gas_price IS NOT NULL AND t.block_timestamp IS NOT NULL AND t.to_address IN (SELECT address FROM eth_contracts)
GROUP BY 1, 2

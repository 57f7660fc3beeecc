-- Transaction rows whose block number has no block row.
SELECT hash, block_number, block_timestamp FROM eth_transactions t
WHERE block_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM eth_blocks b WHERE b.number = t.block_number)

-- Dirty-row counts per check, with the checked table's row count.
WITH t AS (SELECT count(*) AS n FROM eth_transactions),
     b AS (SELECT count(*) AS n FROM eth_blocks),
     c AS (SELECT count(*) AS n FROM eth_contracts),
     s AS (SELECT count(*) AS n FROM scam_reports)
SELECT 'tx_null_block_number' AS "check", (SELECT count(*) FROM eth_transactions WHERE block_number IS NULL) AS bad_rows, (SELECT n FROM t) AS total_rows
UNION ALL SELECT 'tx_null_from_address', (SELECT count(*) FROM eth_transactions WHERE from_address IS NULL), (SELECT n FROM t)
UNION ALL SELECT 'tx_null_to_address', (SELECT count(*) FROM eth_transactions WHERE to_address IS NULL), (SELECT n FROM t)
UNION ALL SELECT 'tx_null_value', (SELECT count(*) FROM eth_transactions WHERE value IS NULL), (SELECT n FROM t)
UNION ALL SELECT 'tx_null_gas', (SELECT count(*) FROM eth_transactions WHERE gas IS NULL), (SELECT n FROM t)
UNION ALL SELECT 'tx_null_gas_price', (SELECT count(*) FROM eth_transactions WHERE gas_price IS NULL), (SELECT n FROM t)
UNION ALL SELECT 'tx_null_block_timestamp', (SELECT count(*) FROM eth_transactions WHERE block_timestamp IS NULL), (SELECT n FROM t)
UNION ALL SELECT 'tx_repeated_rows', (SELECT n FROM t) - (SELECT count(*) FROM (SELECT DISTINCT * FROM eth_transactions)), (SELECT n FROM t)
UNION ALL SELECT 'tx_repeated_hash', (SELECT n FROM t) - (SELECT count(DISTINCT hash) FROM eth_transactions), (SELECT n FROM t)
UNION ALL SELECT 'tx_address_not_lowercase_hex', (SELECT count(*) FROM eth_transactions WHERE to_address IS NOT NULL AND NOT regexp_full_match(to_address, '0x[0-9a-f]{40}')), (SELECT n FROM t)
UNION ALL SELECT 'block_null_miner', (SELECT count(*) FROM eth_blocks WHERE miner IS NULL), (SELECT n FROM b)
UNION ALL SELECT 'block_null_size', (SELECT count(*) FROM eth_blocks WHERE size IS NULL), (SELECT n FROM b)
UNION ALL SELECT 'block_repeated_number', (SELECT n FROM b) - (SELECT count(DISTINCT number) FROM eth_blocks), (SELECT n FROM b)
UNION ALL SELECT 'contract_repeated_address', (SELECT n FROM c) - (SELECT count(DISTINCT address) FROM eth_contracts), (SELECT n FROM c)
UNION ALL SELECT 'scam_null_address', (SELECT count(*) FROM scam_reports WHERE address IS NULL), (SELECT n FROM s)

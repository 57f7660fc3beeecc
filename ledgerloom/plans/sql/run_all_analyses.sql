-- Row counts of the twelve published analyses, as the run manifest lists them.
SELECT 'monthly_transaction_count' AS analysis, CAST(count(*) AS BIGINT) AS rows FROM (
-- Transactions per UTC month (MM/yyyy) over rows with a timestamp.
SELECT strftime(date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)), '%m/%Y') AS month,
       count(*) AS tx_count
FROM eth_transactions
WHERE block_timestamp IS NOT NULL
GROUP BY 1
)
UNION ALL
SELECT 'monthly_average_value' AS analysis, CAST(count(*) AS BIGINT) AS rows FROM (
-- Mean wei per transaction and UTC month: exact sum, one division.
SELECT strftime(date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)), '%m/%Y') AS month,
       CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(*) AS avg_value
FROM eth_transactions
WHERE value IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1
)
UNION ALL
SELECT 'top_contracts_by_value' AS analysis, CAST(count(*) AS BIGINT) AS rows FROM (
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
)
UNION ALL
SELECT 'top_miners_by_size' AS analysis, CAST(count(*) AS BIGINT) AS rows FROM (
-- Ten miners by summed block size, dense-ranked after the cut.
WITH totals AS (
    SELECT miner, sum(size) AS total_size
    FROM eth_blocks
    WHERE miner IS NOT NULL AND size IS NOT NULL
    GROUP BY miner
), top AS (
    SELECT * FROM totals ORDER BY total_size DESC, miner ASC LIMIT 10
)
SELECT miner, CAST(total_size AS BIGINT) AS total_size,
       CAST(dense_rank() OVER (ORDER BY total_size DESC) AS INTEGER) AS rank
FROM top
)
UNION ALL
SELECT 'top_scams_by_value' AS analysis, CAST(count(*) AS BIGINT) AS rows FROM (
-- Fifteen (report, category) pairs by wei received at their listed addresses.
WITH listed AS (
    SELECT DISTINCT id, category, address FROM scam_reports WHERE address IS NOT NULL
), totals AS (
    SELECT s.id AS scam_id, s.category, sum(t.value) AS total_value
    FROM eth_transactions t JOIN listed s ON t.to_address = s.address
    WHERE t.to_address IS NOT NULL AND t.value IS NOT NULL AND t.block_timestamp IS NOT NULL
    GROUP BY s.id, s.category
), top AS (
    SELECT * FROM totals ORDER BY total_value DESC, scam_id ASC, category ASC LIMIT 15
)
SELECT scam_id, category, total_value, CAST(dense_rank() OVER (ORDER BY total_value DESC) AS INTEGER) AS rank
FROM top
)
UNION ALL
SELECT 'scam_value_by_category' AS analysis, CAST(count(*) AS BIGINT) AS rows FROM (
-- Wei received per scam category, once per distinct matching scam row.
WITH listed AS (
    SELECT DISTINCT id, category, status, address FROM scam_reports WHERE address IS NOT NULL
), totals AS (
    SELECT s.category, sum(t.value) AS total_value
    FROM eth_transactions t JOIN listed s ON t.to_address = s.address
    WHERE t.value IS NOT NULL AND t.gas_price IS NOT NULL AND t.block_timestamp IS NOT NULL
    GROUP BY s.category
)
SELECT category, total_value, CAST(dense_rank() OVER (ORDER BY total_value DESC) AS INTEGER) AS rank
FROM totals
)
UNION ALL
SELECT 'scam_value_by_category_month' AS analysis, CAST(count(*) AS BIGINT) AS rows FROM (
-- Monthly wei received per scam category.
WITH listed AS (
    SELECT DISTINCT id, category, status, address FROM scam_reports WHERE address IS NOT NULL
)
SELECT s.category,
       strftime(date_trunc('month', DATE '1970-01-01' + CAST(floor(t.block_timestamp / 86400) AS INTEGER)), '%m/%Y') AS month,
       sum(t.value) AS total_value
FROM eth_transactions t JOIN listed s ON t.to_address = s.address
WHERE t.value IS NOT NULL AND t.gas_price IS NOT NULL AND t.block_timestamp IS NOT NULL
GROUP BY 1, 2
)
UNION ALL
SELECT 'scam_value_by_status_month' AS analysis, CAST(count(*) AS BIGINT) AS rows FROM (
-- Monthly wei received per scam category and report status.
WITH listed AS (
    SELECT DISTINCT id, category, status, address FROM scam_reports WHERE address IS NOT NULL
)
SELECT s.category, s.status,
       strftime(date_trunc('month', DATE '1970-01-01' + CAST(floor(t.block_timestamp / 86400) AS INTEGER)), '%m/%Y') AS month,
       sum(t.value) AS total_value
FROM eth_transactions t JOIN listed s ON t.to_address = s.address
WHERE t.value IS NOT NULL AND t.gas_price IS NOT NULL AND t.block_timestamp IS NOT NULL
GROUP BY 1, 2, 3
)
UNION ALL
SELECT 'top_self_transfers' AS analysis, CAST(count(*) AS BIGINT) AS rows FROM (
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
)
UNION ALL
SELECT 'block_overhead_bits' AS analysis, CAST(count(*) AS BIGINT) AS rows FROM (
-- Bits of the five removable hex columns over every block row.
SELECT CAST(coalesce(sum(
         CASE WHEN length(sha3_uncles) > 0 THEN (length(sha3_uncles) - 2) * 4 ELSE 0 END
       + CASE WHEN length(logs_bloom) > 0 THEN (length(logs_bloom) - 2) * 4 ELSE 0 END
       + CASE WHEN length(transactions_root) > 0 THEN (length(transactions_root) - 2) * 4 ELSE 0 END
       + CASE WHEN length(state_root) > 0 THEN (length(state_root) - 2) * 4 ELSE 0 END
       + CASE WHEN length(receipts_root) > 0 THEN (length(receipts_root) - 2) * 4 ELSE 0 END), 0) AS BIGINT) AS total_bits
FROM eth_blocks
)
UNION ALL
SELECT 'monthly_average_gas_price' AS analysis, CAST(count(*) AS BIGINT) AS rows FROM (
-- Unweighted mean gas price per UTC month.
SELECT strftime(date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)), '%m/%Y') AS month,
       CAST(CAST(sum(CAST(gas_price AS DECIMAL(38,0))) AS VARCHAR) AS DOUBLE) / count(*) AS avg_gas_price
FROM eth_transactions
WHERE gas_price IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1
)
UNION ALL
SELECT 'monthly_average_contract_gas' AS analysis, CAST(count(*) AS BIGINT) AS rows FROM (
-- Mean gas limit of transactions sent to listed contracts, per UTC month.
SELECT strftime(date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)), '%m/%Y') AS month,
       CAST(CAST(sum(CAST(gas AS DECIMAL(38,0))) AS VARCHAR) AS DOUBLE) / count(*) AS avg_gas
FROM eth_transactions
WHERE gas IS NOT NULL AND gas_price IS NOT NULL AND block_timestamp IS NOT NULL
  AND to_address IN (SELECT address FROM eth_contracts WHERE address IS NOT NULL)
GROUP BY 1
)

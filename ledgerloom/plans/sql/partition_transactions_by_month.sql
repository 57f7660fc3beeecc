-- Every ledger row with the first day of its UTC month.
SELECT hash, block_number, to_address, value, block_timestamp,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)) AS DATE) AS month_start
FROM eth_transactions

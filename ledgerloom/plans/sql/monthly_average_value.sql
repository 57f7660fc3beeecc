-- Mean wei per transaction and UTC month: exact sum, one division.
SELECT strftime(date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)), '%m/%Y') AS month,
       CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(*) AS avg_value
FROM eth_transactions
WHERE value IS NOT NULL AND block_timestamp IS NOT NULL
GROUP BY 1

-- Rows and wei per decimal order of magnitude of value.
SELECT CAST(CASE WHEN value = 0 THEN -1 ELSE length(CAST(value AS VARCHAR)) - 1 END AS INTEGER) AS magnitude,
       count(*) AS tx_count, sum(value) AS total_value
FROM eth_transactions WHERE value IS NOT NULL AND value >= 0 GROUP BY 1

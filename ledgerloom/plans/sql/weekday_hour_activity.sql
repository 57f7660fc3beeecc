-- Rows per UTC ISO weekday and hour, with their share of all counted rows.
WITH c AS (
    SELECT CAST(isodow(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)) AS INTEGER) AS weekday,
           CAST(floor(((block_timestamp % 86400 + 86400) % 86400) / 3600) AS INTEGER) AS hour,
           count(*) AS tx_count
    FROM eth_transactions WHERE block_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT weekday, hour, tx_count, tx_count / sum(tx_count) OVER () AS share FROM c

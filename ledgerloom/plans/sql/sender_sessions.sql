-- Sessions per sender, split where the gap to the previous active second exceeds 1800 seconds.
WITH d AS (
    SELECT from_address, block_timestamp, count(*) AS n, sum(value) AS v
    FROM eth_transactions WHERE from_address IS NOT NULL AND block_timestamp IS NOT NULL
    GROUP BY 1, 2
), r AS (
    SELECT *, lag(block_timestamp) OVER (PARTITION BY from_address ORDER BY block_timestamp) AS prev FROM d
), s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR block_timestamp - prev > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY from_address ORDER BY block_timestamp ROWS UNBOUNDED PRECEDING) AS sid
    FROM r
)
SELECT from_address, min(block_timestamp) AS session_start, max(block_timestamp) AS session_end,
       CAST(sum(n) AS BIGINT) AS tx_count, coalesce(sum(v), CAST(0 AS DECIMAL(38,0))) AS total_value
FROM s GROUP BY from_address, sid

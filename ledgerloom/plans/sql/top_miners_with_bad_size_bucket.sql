-- Size per miner, with rows of NULL size counted as 1 for miner '0'.
SELECT CASE WHEN size IS NULL THEN '0' ELSE miner END AS miner,
       CAST(sum(coalesce(size, 1)) AS BIGINT) AS total_size,
       count(*) FILTER (WHERE size IS NULL) AS bad_rows
FROM eth_blocks
WHERE size IS NULL OR miner IS NOT NULL
GROUP BY 1

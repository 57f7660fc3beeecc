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

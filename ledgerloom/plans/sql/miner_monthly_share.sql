-- Each miner's blocks, share and dense rank per UTC month.
WITH b AS (SELECT DISTINCT ON (hash) * FROM eth_blocks),
c AS (
    SELECT strftime(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), '%m/%Y') AS month, miner, count(*) AS blocks
    FROM b WHERE miner IS NOT NULL GROUP BY 1, 2
)
SELECT month, miner, blocks, blocks / sum(blocks) OVER (PARTITION BY month) AS share,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY blocks DESC) AS INTEGER) AS rank
FROM c

-- Per month: miners, top share, top-three share and Herfindahl index, from exact block counts.
WITH b AS (SELECT DISTINCT ON (hash) * FROM eth_blocks),
c AS (
    SELECT strftime(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), '%m/%Y') AS month, miner, count(*) AS blocks
    FROM b WHERE miner IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY blocks DESC, miner) AS pos,
           sum(blocks) OVER (PARTITION BY month) AS total
    FROM c
)
SELECT month, count(*) AS miners, max(blocks / total) AS top_share,
       CAST(sum(blocks) FILTER (WHERE pos <= 3) AS DOUBLE) / CAST(max(total) AS DOUBLE) AS top3_share,
       CAST(sum(blocks * blocks) AS DOUBLE) / (CAST(max(total) AS DOUBLE) * CAST(max(total) AS DOUBLE)) AS hhi
FROM r GROUP BY month

-- Seconds between consecutive canonical blocks, per UTC month of the later block.
WITH b AS (
    SELECT DISTINCT ON (hash) * FROM eth_blocks
), p AS (
    SELECT DISTINCT parent_hash FROM eth_blocks WHERE parent_hash IS NOT NULL
), canon AS (
    SELECT number, timestamp FROM (
        SELECT b.number, b.timestamp,
               row_number() OVER (PARTITION BY b.number ORDER BY (p.parent_hash IS NOT NULL) DESC,
                                  b.timestamp ASC NULLS FIRST, b.hash ASC) AS rn
        FROM b LEFT JOIN p ON b.hash = p.parent_hash
    ) WHERE rn = 1
), iv AS (
    SELECT timestamp, timestamp - lag(timestamp) OVER (ORDER BY number) AS interval FROM canon
)
SELECT strftime(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), '%m/%Y') AS month,
       count(*) AS intervals, avg(interval) AS avg_interval, max(interval) AS max_interval,
       count(*) FILTER (WHERE interval < 0) AS negative_intervals
FROM iv WHERE interval IS NOT NULL GROUP BY 1

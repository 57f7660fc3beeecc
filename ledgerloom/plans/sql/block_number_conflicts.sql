-- Heights with two or more distinct block hashes.
SELECT number, count(DISTINCT hash) AS hash_count,
       list_sort(list_distinct(list(hash))) AS hashes,
       list_sort(list_distinct(list(miner) FILTER (WHERE miner IS NOT NULL))) AS miners
FROM eth_blocks GROUP BY number HAVING count(DISTINCT hash) >= 2

-- New senders per month and how many of them sent in later months.
WITH active AS (
    SELECT DISTINCT from_address,
           date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)) AS month
    FROM eth_transactions WHERE from_address IS NOT NULL AND block_timestamp IS NOT NULL
), firsts AS (
    SELECT from_address, min(month) AS cohort FROM active GROUP BY 1
), sizes AS (
    SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1
)
SELECT strftime(f.cohort, '%m/%Y') AS cohort, strftime(a.month, '%m/%Y') AS month,
       CAST(date_diff('month', f.cohort, a.month) AS INTEGER) AS months_since, s.cohort_size,
       count(*) AS active_senders, count(*) / s.cohort_size AS retention
FROM active a JOIN firsts f USING (from_address) JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, a.month, s.cohort_size

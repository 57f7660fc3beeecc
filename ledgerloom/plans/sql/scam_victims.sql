-- Addresses that paid reported scam addresses.
WITH addrs AS (
    SELECT DISTINCT address FROM scam_reports WHERE address IS NOT NULL
), pay AS (
    SELECT * FROM eth_transactions
    WHERE from_address IS NOT NULL AND value IS NOT NULL AND to_address IN (SELECT address FROM addrs)
), hits AS (
    SELECT p.from_address, count(DISTINCT s.id) AS reports
    FROM (SELECT DISTINCT from_address, to_address FROM pay) p
    JOIN (SELECT DISTINCT id, address FROM scam_reports WHERE address IS NOT NULL) s ON p.to_address = s.address
    GROUP BY 1
)
SELECT p.from_address, count(*) AS payments, sum(p.value) AS total_paid, any_value(h.reports) AS reports,
       min(p.block_timestamp) AS first_payment
FROM pay p LEFT JOIN hits h ON h.from_address = p.from_address
GROUP BY p.from_address

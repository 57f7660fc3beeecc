-- Per scam report: addresses listed, payments, victims, wei taken, first and last payment.
WITH reports AS (
    SELECT id AS scam_id, min(category) AS category, min(status) AS status, count(DISTINCT address) AS addresses
    FROM scam_reports GROUP BY id
), listed AS (
    SELECT DISTINCT id, address FROM scam_reports WHERE address IS NOT NULL
), stats AS (
    SELECT s.id AS scam_id, count(*) AS payments, count(DISTINCT t.from_address) AS victims,
           sum(t.value) AS total_value, min(t.block_timestamp) AS first_payment, max(t.block_timestamp) AS last_payment
    FROM eth_transactions t JOIN listed s ON t.to_address = s.address
    WHERE t.value IS NOT NULL
    GROUP BY s.id
)
SELECT r.scam_id, r.category, r.status, r.addresses, coalesce(st.payments, 0) AS payments,
       coalesce(st.victims, 0) AS victims, coalesce(st.total_value, CAST(0 AS DECIMAL(38,0))) AS total_value,
       st.first_payment, st.last_payment
FROM reports r LEFT JOIN stats st ON st.scam_id = r.scam_id

-- Scam takings by thirty-day span around the time a report first went offline or inactive.
WITH gone AS (
    SELECT id, min(changed_at) AS offline_at FROM scam_status_changes WHERE status IN ('Offline', 'Inactive') GROUP BY id
), listed AS (
    SELECT DISTINCT id, category, status, address FROM scam_reports
)
SELECT l.category, CAST(floor((t.block_timestamp - g.offline_at) / 2592000) AS BIGINT) AS period,
       count(*) AS payments, count(DISTINCT l.id) AS reports, CAST(sum(t.value) AS DECIMAL(38, 0)) AS total_value
FROM eth_transactions t JOIN listed l ON l.address = t.to_address JOIN gone g ON g.id = l.id
WHERE t.value IS NOT NULL AND t.gas_price IS NOT NULL AND t.block_timestamp IS NOT NULL AND g.offline_at IS NOT NULL
GROUP BY 1, 2

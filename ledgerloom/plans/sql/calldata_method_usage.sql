-- Calls per four-byte selector of the call data.
SELECT lower(substr(input, 1, 10)) AS selector, count(*) AS calls,
       count(DISTINCT to_address) AS contracts, count(DISTINCT from_address) AS senders
FROM eth_transactions WHERE length(input) >= 10 GROUP BY 1

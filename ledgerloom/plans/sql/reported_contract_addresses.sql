-- Scam-report addresses that are listed contracts.
WITH r AS (SELECT DISTINCT ON (id, address) id AS scam_id, address, category FROM scam_reports WHERE address IS NOT NULL),
f AS (SELECT address, bool_or(is_erc20) AS is_erc20 FROM eth_contracts WHERE address IS NOT NULL GROUP BY address)
SELECT r.scam_id, r.address, r.category, f.is_erc20 FROM r JOIN f ON f.address = r.address

-- Contracts deployed per UTC month and token standard.
WITH c AS (
    SELECT address, min(block_number) AS bn, bool_or(is_erc20) AS e20, bool_or(is_erc721) AS e721
    FROM eth_contracts WHERE address IS NOT NULL GROUP BY address
), bt AS (SELECT number, min(timestamp) AS ts FROM eth_blocks GROUP BY number)
SELECT strftime(DATE '1970-01-01' + CAST(floor(bt.ts / 86400) AS INTEGER), '%m/%Y') AS month,
       CASE WHEN e20 IS TRUE THEN 'erc20' WHEN e721 IS TRUE THEN 'erc721' ELSE 'other' END AS kind,
       count(*) AS contracts
FROM c JOIN bt ON bt.number = c.bn
GROUP BY 1, 2

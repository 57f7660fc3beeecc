-- Monthly rows and wei sent to ERC-20, ERC-721, other contracts and plain accounts.
WITH c AS (
    SELECT address, bool_or(is_erc20) AS e20, bool_or(is_erc721) AS e721
    FROM eth_contracts WHERE address IS NOT NULL GROUP BY address
)
SELECT strftime(DATE '1970-01-01' + CAST(floor(t.block_timestamp / 86400) AS INTEGER), '%m/%Y') AS month,
       CASE WHEN c.address IS NULL THEN 'account' WHEN c.e20 IS TRUE THEN 'erc20'
            WHEN c.e721 IS TRUE THEN 'erc721' ELSE 'contract' END AS target,
       count(*) AS tx_count, coalesce(sum(t.value), CAST(0 AS DECIMAL(38,0))) AS total_value
FROM eth_transactions t LEFT JOIN c ON c.address = t.to_address
WHERE t.block_timestamp IS NOT NULL AND t.to_address IS NOT NULL
GROUP BY 1, 2

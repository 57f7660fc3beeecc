-- Contracts declaring each function signature hash, and how many are ERC-20.
WITH s AS (
    SELECT DISTINCT address, lower(trim(part)) AS sighash
    FROM (SELECT address, unnest(string_split(function_sighashes, ',')) AS part FROM eth_contracts WHERE address IS NOT NULL)
    WHERE lower(trim(part)) <> ''
), f AS (SELECT address, bool_or(is_erc20) AS e20 FROM eth_contracts WHERE address IS NOT NULL GROUP BY address)
SELECT s.sighash, count(*) AS contracts, count(*) FILTER (WHERE f.e20 IS TRUE) AS erc20_contracts
FROM s LEFT JOIN f ON f.address = s.address GROUP BY s.sighash

-- One row per contract address with merged token flags and first block.
SELECT address, count(*) AS listings, bool_or(is_erc20) AS is_erc20, bool_or(is_erc721) AS is_erc721,
       min(block_number) AS block_number
FROM eth_contracts WHERE address IS NOT NULL GROUP BY address

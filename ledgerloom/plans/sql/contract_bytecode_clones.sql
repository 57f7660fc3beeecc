-- Bytecodes held by at least two distinct addresses.
SELECT min(address) AS first_address, CAST(length(bytecode) AS BIGINT) AS code_length, count(DISTINCT address) AS contracts
FROM eth_contracts WHERE address IS NOT NULL AND bytecode IS NOT NULL
GROUP BY bytecode HAVING count(DISTINCT address) >= 2

-- One row per hash: greatest block number (NULL lowest), then greatest index.
SELECT hash, block_number, transaction_index, from_address, to_address, value, gas, gas_price, block_timestamp, copies
FROM (
    SELECT *, count(*) OVER (PARTITION BY hash) AS copies,
           row_number() OVER (PARTITION BY hash ORDER BY block_number DESC NULLS LAST, transaction_index DESC NULLS LAST, from_address DESC NULLS LAST, to_address DESC NULLS LAST, value DESC NULLS LAST, gas DESC NULLS LAST, gas_price DESC NULLS LAST, block_timestamp DESC NULLS LAST, nonce DESC NULLS LAST, block_hash DESC NULLS LAST) AS rn
    FROM eth_transactions WHERE hash IS NOT NULL
) WHERE rn = 1

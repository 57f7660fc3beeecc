-- The hundred distinct transactions with the largest fee ceiling.
WITH d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY hash ORDER BY block_number DESC NULLS LAST, transaction_index DESC NULLS LAST, from_address DESC NULLS LAST, to_address DESC NULLS LAST, value DESC NULLS LAST, gas DESC NULLS LAST, gas_price DESC NULLS LAST, block_timestamp DESC NULLS LAST, nonce DESC NULLS LAST, block_hash DESC NULLS LAST) AS rn
        FROM eth_transactions WHERE hash IS NOT NULL AND gas IS NOT NULL AND gas_price IS NOT NULL
    ) WHERE rn = 1
), f AS (
    SELECT hash, from_address, gas, gas_price,
           CAST(CAST(gas AS DECIMAL(38,0)) * CAST(gas_price AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS fee_ceiling FROM d
)
SELECT *, CAST(row_number() OVER (ORDER BY fee_ceiling DESC, hash) AS INTEGER) AS rank
FROM f ORDER BY fee_ceiling DESC, hash LIMIT 100

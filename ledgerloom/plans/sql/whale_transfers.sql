-- Distinct transactions (as de-duplicated) moving at least 10^21 wei.
WITH d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY hash ORDER BY block_number DESC NULLS LAST, transaction_index DESC NULLS LAST, from_address DESC NULLS LAST, to_address DESC NULLS LAST, value DESC NULLS LAST, gas DESC NULLS LAST, gas_price DESC NULLS LAST, block_timestamp DESC NULLS LAST, nonce DESC NULLS LAST, block_hash DESC NULLS LAST) AS rn
        FROM eth_transactions WHERE hash IS NOT NULL
    ) WHERE rn = 1
)
SELECT hash, from_address, to_address, value,
       strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%m/%Y') AS month
FROM d WHERE value >= CAST('1000000000000000000000' AS DECIMAL(38,0))

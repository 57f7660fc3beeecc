-- Bits of the five removable hex columns over every block row.
SELECT CAST(coalesce(sum(
         CASE WHEN length(sha3_uncles) > 0 THEN (length(sha3_uncles) - 2) * 4 ELSE 0 END
       + CASE WHEN length(logs_bloom) > 0 THEN (length(logs_bloom) - 2) * 4 ELSE 0 END
       + CASE WHEN length(transactions_root) > 0 THEN (length(transactions_root) - 2) * 4 ELSE 0 END
       + CASE WHEN length(state_root) > 0 THEN (length(state_root) - 2) * 4 ELSE 0 END
       + CASE WHEN length(receipts_root) > 0 THEN (length(receipts_root) - 2) * 4 ELSE 0 END), 0) AS BIGINT) AS total_bits
FROM eth_blocks

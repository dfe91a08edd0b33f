-- Payloads first received an hour or more after their collection.
WITH landed AS (
    SELECT park_id, collected_at, payload, min(received_at) AS received_at FROM live_payloads GROUP BY 1, 2, 3
)
SELECT park_id, collected_at, received_at, (epoch_us(received_at) - epoch_us(collected_at)) // 1000000 AS delay_seconds
FROM landed WHERE received_at >= collected_at + INTERVAL 1 HOUR

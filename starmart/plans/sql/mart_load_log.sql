SELECT 1::BIGINT AS id, max(TIMESTAMP '2025-01-01 00:00:00') AS load_dttm FROM fact

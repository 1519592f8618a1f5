-- Seeded random assistant per distinct response_id: first 8 hex digits of md5('42:<id>') mod 3.
SELECT DISTINCT response_id, (['ChatGPT', 'Claude', 'Gemini'])[CAST(CAST(('0x' || substr(md5('42:' || CAST(response_id AS VARCHAR)), 1, 8)) AS BIGINT) % 3 AS INTEGER) + 1] AS prediction FROM responses

-- Vocabulary of the free-text answers: ids by descending frequency, then token.
WITH occurrences AS (
  SELECT unnest(regexp_extract_all(lower(use_text), '[\p{L}\p{N}]+')) AS token FROM responses WHERE use_text IS NOT NULL
  UNION ALL
  SELECT unnest(regexp_extract_all(lower(fail_text), '[\p{L}\p{N}]+')) AS token FROM responses WHERE fail_text IS NOT NULL
),
vocab AS (
  SELECT token, CAST(row_number() OVER (ORDER BY count(*) DESC, token) - 1 AS BIGINT) AS token_id, CAST(count(*) AS BIGINT) AS freq
  FROM occurrences GROUP BY token
)
SELECT token, token_id, freq FROM vocab

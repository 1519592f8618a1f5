-- Vocabulary ids of the tokens of every non-null free-text answer, in order.
WITH occurrences AS (
  SELECT unnest(regexp_extract_all(lower(use_text), '[\p{L}\p{N}]+')) AS token FROM responses WHERE use_text IS NOT NULL
  UNION ALL
  SELECT unnest(regexp_extract_all(lower(fail_text), '[\p{L}\p{N}]+')) AS token FROM responses WHERE fail_text IS NOT NULL
),
vocab AS (
  SELECT token, CAST(row_number() OVER (ORDER BY count(*) DESC, token) - 1 AS BIGINT) AS token_id, CAST(count(*) AS BIGINT) AS freq
  FROM occurrences GROUP BY token
),
rows AS (SELECT DISTINCT response_id, use_text, fail_text FROM responses),
texts AS (
  SELECT response_id, 'use_text' AS field, regexp_extract_all(lower(use_text), '[\p{L}\p{N}]+') AS toks FROM rows WHERE use_text IS NOT NULL
  UNION ALL
  SELECT response_id, 'fail_text' AS field, regexp_extract_all(lower(fail_text), '[\p{L}\p{N}]+') AS toks FROM rows WHERE fail_text IS NOT NULL
),
positions AS (
  SELECT response_id, field, toks, unnest(generate_series(1, len(toks))) AS pos FROM texts
),
ids AS (
  SELECT p.response_id, p.field, p.pos, v.token_id FROM positions p JOIN vocab v ON v.token = p.toks[p.pos]
)
SELECT t.response_id, t.field, coalesce((SELECT list(i.token_id ORDER BY i.pos) FROM ids i WHERE i.response_id = t.response_id AND i.field = t.field), []) AS token_ids
FROM texts t

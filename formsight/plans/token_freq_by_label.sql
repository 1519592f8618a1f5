-- Occurrences of every token and responses containing it, per label.
WITH rows AS (SELECT DISTINCT response_id, label, use_text, fail_text FROM responses WHERE coalesce(label NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)),
occ AS (
  SELECT response_id, label, unnest(regexp_extract_all(lower(use_text), '[\p{L}\p{N}]+')) AS token FROM rows WHERE use_text IS NOT NULL
  UNION ALL
  SELECT response_id, label, unnest(regexp_extract_all(lower(fail_text), '[\p{L}\p{N}]+')) AS token FROM rows WHERE fail_text IS NOT NULL
)
SELECT label, token, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT response_id) AS BIGINT) AS n_responses FROM occ GROUP BY label, token

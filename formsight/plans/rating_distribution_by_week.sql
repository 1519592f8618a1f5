-- Share of each parsed rating value per question and Monday-started submission week.
WITH rows AS (SELECT DISTINCT * FROM responses),
long AS (
  SELECT CAST(date_trunc('week', submitted_at) AS DATE) AS week, 'academic' AS question, TRY_CAST(regexp_extract(academic, '^([0-9]+)', 1) AS BIGINT) AS rating FROM rows
  UNION ALL
  SELECT CAST(date_trunc('week', submitted_at) AS DATE) AS week, 'subopt_freq' AS question, TRY_CAST(regexp_extract(subopt_freq, '^([0-9]+)', 1) AS BIGINT) AS rating FROM rows
  UNION ALL
  SELECT CAST(date_trunc('week', submitted_at) AS DATE) AS week, 'expect_refs' AS question, TRY_CAST(regexp_extract(expect_refs, '^([0-9]+)', 1) AS BIGINT) AS rating FROM rows
  UNION ALL
  SELECT CAST(date_trunc('week', submitted_at) AS DATE) AS week, 'verify_freq' AS question, TRY_CAST(regexp_extract(verify_freq, '^([0-9]+)', 1) AS BIGINT) AS rating FROM rows
),
counts AS (SELECT week, question, rating, count(*) AS n FROM long GROUP BY week, question, rating)
SELECT week, question, rating, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY week, question) AS share FROM counts

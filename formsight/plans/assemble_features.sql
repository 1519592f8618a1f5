-- Feature vector of every complete survey response: two ratings, then the option flags of the options chosen somewhere, in code-point order.
WITH complete AS (
  SELECT * FROM responses
  WHERE response_id IS NOT NULL AND respondent_id IS NOT NULL
    AND submitted_at IS NOT NULL AND received_at IS NOT NULL
    AND coalesce(academic NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)
    AND coalesce(subopt_freq NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)
    AND coalesce(best_tasks NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)
    AND coalesce(subopt_tasks NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)
    AND coalesce(expect_refs NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)
    AND coalesce(verify_freq NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)
    AND coalesce(use_text NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)
    AND coalesce(fail_text NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)
    AND coalesce(label NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false)
    AND TRY_CAST(regexp_extract(academic, '^([0-9]+)', 1) AS BIGINT) IS NOT NULL
    AND TRY_CAST(regexp_extract(subopt_freq, '^([0-9]+)', 1) AS BIGINT) IS NOT NULL
),
features AS (
  SELECT response_id, label,
    CAST(TRY_CAST(regexp_extract(academic, '^([0-9]+)', 1) AS BIGINT) AS DOUBLE) AS a,
    CAST(TRY_CAST(regexp_extract(subopt_freq, '^([0-9]+)', 1) AS BIGINT) AS DOUBLE) AS s,
    CASE WHEN contains(best_tasks, 'Math computations') THEN 1.0 ELSE 0.0 END AS b0,
    CASE WHEN contains(best_tasks, 'Writing or debugging code') THEN 1.0 ELSE 0.0 END AS b1,
    CASE WHEN contains(best_tasks, 'Data processing or analysis') THEN 1.0 ELSE 0.0 END AS b2,
    CASE WHEN contains(best_tasks, 'Explaining complex concepts simply') THEN 1.0 ELSE 0.0 END AS b3,
    CASE WHEN contains(subopt_tasks, 'Math computations') THEN 1.0 ELSE 0.0 END AS t0,
    CASE WHEN contains(subopt_tasks, 'Writing or debugging code') THEN 1.0 ELSE 0.0 END AS t1,
    CASE WHEN contains(subopt_tasks, 'Data processing or analysis') THEN 1.0 ELSE 0.0 END AS t2,
    CASE WHEN contains(subopt_tasks, 'Explaining complex concepts simply') THEN 1.0 ELSE 0.0 END AS t3
  FROM complete
),
classes AS (
  SELECT bool_or(b0 = 1.0) AS hb0,
    bool_or(b1 = 1.0) AS hb1,
    bool_or(b2 = 1.0) AS hb2,
    bool_or(b3 = 1.0) AS hb3,
    bool_or(t0 = 1.0) AS ht0,
    bool_or(t1 = 1.0) AS ht1,
    bool_or(t2 = 1.0) AS ht2,
    bool_or(t3 = 1.0) AS ht3
  FROM features
)
SELECT DISTINCT f.response_id,
  list_filter([f.a, f.s, CASE WHEN k.hb2 THEN f.b2 END, CASE WHEN k.hb3 THEN f.b3 END, CASE WHEN k.hb0 THEN f.b0 END, CASE WHEN k.hb1 THEN f.b1 END, CASE WHEN k.ht2 THEN f.t2 END, CASE WHEN k.ht3 THEN f.t3 END, CASE WHEN k.ht0 THEN f.t0 END, CASE WHEN k.ht1 THEN f.t1 END], lambda x: x IS NOT NULL) AS features,
  f.label
FROM features f CROSS JOIN classes k

-- Rows per split, label and prediction of the brute-force 3-nearest-neighbour baseline.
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
numbered AS (
  SELECT *, row_number() OVER (ORDER BY response_id) - 1 AS ord, count(*) OVER () AS n
  FROM features
),
split AS (
  SELECT *, CASE WHEN ord < floor(CAST(0.7 AS DOUBLE) * n) THEN 'train' ELSE 'test' END AS split
  FROM numbered
),
ranked AS (
  SELECT q.ord AS qrow, t.response_id AS neighbour_id, t.label AS nlabel,
    (q.a - t.a) * (q.a - t.a) + (q.s - t.s) * (q.s - t.s) + (q.b0 - t.b0) * (q.b0 - t.b0) + (q.b1 - t.b1) * (q.b1 - t.b1) + (q.b2 - t.b2) * (q.b2 - t.b2) + (q.b3 - t.b3) * (q.b3 - t.b3) + (q.t0 - t.t0) * (q.t0 - t.t0) + (q.t1 - t.t1) * (q.t1 - t.t1) + (q.t2 - t.t2) * (q.t2 - t.t2) + (q.t3 - t.t3) * (q.t3 - t.t3) AS sq_distance,
    row_number() OVER (PARTITION BY q.ord ORDER BY (q.a - t.a) * (q.a - t.a) + (q.s - t.s) * (q.s - t.s) + (q.b0 - t.b0) * (q.b0 - t.b0) + (q.b1 - t.b1) * (q.b1 - t.b1) + (q.b2 - t.b2) * (q.b2 - t.b2) + (q.b3 - t.b3) * (q.b3 - t.b3) + (q.t0 - t.t0) * (q.t0 - t.t0) + (q.t1 - t.t1) * (q.t1 - t.t1) + (q.t2 - t.t2) * (q.t2 - t.t2) + (q.t3 - t.t3) * (q.t3 - t.t3), t.response_id) AS rnk
  FROM split q JOIN split t ON t.split = 'train'
),
votes AS (
  SELECT qrow, nlabel, count(*) AS c FROM ranked WHERE rnk <= 3 GROUP BY qrow, nlabel
),
predicted AS (
  SELECT qrow, nlabel AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY qrow ORDER BY c DESC, nlabel) AS pick
    FROM votes) WHERE pick = 1
),
scored AS (
  SELECT s.*, p.prediction FROM split s JOIN predicted p ON p.qrow = s.ord
)
SELECT split, label, prediction, CAST(count(*) AS BIGINT) AS n FROM scored GROUP BY split, label, prediction

-- Rows, real nulls and missing-value tokens of every column of the response table.
SELECT 'response_id' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(response_id) AS BIGINT) AS n_null,
  CAST(0 AS BIGINT) AS n_token,
  (count(*) - count(response_id) + 0) / count(*) AS missing_share
FROM responses
UNION ALL
SELECT 'respondent_id' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(respondent_id) AS BIGINT) AS n_null,
  CAST(0 AS BIGINT) AS n_token,
  (count(*) - count(respondent_id) + 0) / count(*) AS missing_share
FROM responses
UNION ALL
SELECT 'submitted_at' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(submitted_at) AS BIGINT) AS n_null,
  CAST(0 AS BIGINT) AS n_token,
  (count(*) - count(submitted_at) + 0) / count(*) AS missing_share
FROM responses
UNION ALL
SELECT 'received_at' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(received_at) AS BIGINT) AS n_null,
  CAST(0 AS BIGINT) AS n_token,
  (count(*) - count(received_at) + 0) / count(*) AS missing_share
FROM responses
UNION ALL
SELECT 'academic' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(academic) AS BIGINT) AS n_null,
  CAST(sum(CASE WHEN academic IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END) AS BIGINT) AS n_token,
  (count(*) - count(academic) + sum(CASE WHEN academic IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END)) / count(*) AS missing_share
FROM responses
UNION ALL
SELECT 'subopt_freq' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(subopt_freq) AS BIGINT) AS n_null,
  CAST(sum(CASE WHEN subopt_freq IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END) AS BIGINT) AS n_token,
  (count(*) - count(subopt_freq) + sum(CASE WHEN subopt_freq IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END)) / count(*) AS missing_share
FROM responses
UNION ALL
SELECT 'best_tasks' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(best_tasks) AS BIGINT) AS n_null,
  CAST(sum(CASE WHEN best_tasks IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END) AS BIGINT) AS n_token,
  (count(*) - count(best_tasks) + sum(CASE WHEN best_tasks IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END)) / count(*) AS missing_share
FROM responses
UNION ALL
SELECT 'subopt_tasks' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(subopt_tasks) AS BIGINT) AS n_null,
  CAST(sum(CASE WHEN subopt_tasks IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END) AS BIGINT) AS n_token,
  (count(*) - count(subopt_tasks) + sum(CASE WHEN subopt_tasks IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END)) / count(*) AS missing_share
FROM responses
UNION ALL
SELECT 'expect_refs' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(expect_refs) AS BIGINT) AS n_null,
  CAST(sum(CASE WHEN expect_refs IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END) AS BIGINT) AS n_token,
  (count(*) - count(expect_refs) + sum(CASE WHEN expect_refs IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END)) / count(*) AS missing_share
FROM responses
UNION ALL
SELECT 'verify_freq' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(verify_freq) AS BIGINT) AS n_null,
  CAST(sum(CASE WHEN verify_freq IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END) AS BIGINT) AS n_token,
  (count(*) - count(verify_freq) + sum(CASE WHEN verify_freq IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END)) / count(*) AS missing_share
FROM responses
UNION ALL
SELECT 'use_text' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(use_text) AS BIGINT) AS n_null,
  CAST(sum(CASE WHEN use_text IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END) AS BIGINT) AS n_token,
  (count(*) - count(use_text) + sum(CASE WHEN use_text IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END)) / count(*) AS missing_share
FROM responses
UNION ALL
SELECT 'fail_text' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(fail_text) AS BIGINT) AS n_null,
  CAST(sum(CASE WHEN fail_text IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END) AS BIGINT) AS n_token,
  (count(*) - count(fail_text) + sum(CASE WHEN fail_text IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END)) / count(*) AS missing_share
FROM responses
UNION ALL
SELECT 'label' AS "column", CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) - count(label) AS BIGINT) AS n_null,
  CAST(sum(CASE WHEN label IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END) AS BIGINT) AS n_token,
  (count(*) - count(label) + sum(CASE WHEN label IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 1 ELSE 0 END)) / count(*) AS missing_share
FROM responses

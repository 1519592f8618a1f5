-- Share of complete responses choosing each option, per label and question.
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
rows AS (SELECT DISTINCT * FROM complete),
opts AS (SELECT unnest(['Math computations', 'Writing or debugging code', 'Data processing or analysis', 'Explaining complex concepts simply']) AS option),
questions AS (SELECT unnest(['best_tasks', 'subopt_tasks']) AS question)
SELECT r.label, q.question, o.option, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(sum(CASE WHEN contains(CASE q.question WHEN 'best_tasks' THEN r.best_tasks ELSE r.subopt_tasks END, o.option) THEN 1 ELSE 0 END) AS BIGINT) AS n_chosen,
  sum(CASE WHEN contains(CASE q.question WHEN 'best_tasks' THEN r.best_tasks ELSE r.subopt_tasks END, o.option) THEN 1 ELSE 0 END) / count(*) AS rate
FROM rows r CROSS JOIN questions q CROSS JOIN opts o GROUP BY r.label, q.question, o.option

-- Present rating answers of distinct responses that do not start with an ASCII digit.
WITH rows AS (SELECT DISTINCT * FROM responses)
SELECT response_id, 'academic' AS question, academic AS value FROM rows
WHERE coalesce(academic NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false) AND NOT regexp_matches(academic, '^[0-9]')
UNION ALL
SELECT response_id, 'subopt_freq' AS question, subopt_freq AS value FROM rows
WHERE coalesce(subopt_freq NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false) AND NOT regexp_matches(subopt_freq, '^[0-9]')
UNION ALL
SELECT response_id, 'expect_refs' AS question, expect_refs AS value FROM rows
WHERE coalesce(expect_refs NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false) AND NOT regexp_matches(expect_refs, '^[0-9]')
UNION ALL
SELECT response_id, 'verify_freq' AS question, verify_freq AS value FROM rows
WHERE coalesce(verify_freq NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false) AND NOT regexp_matches(verify_freq, '^[0-9]')

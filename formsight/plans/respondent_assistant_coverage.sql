-- Respondents by the number of distinct assistants they rated.
WITH per AS (SELECT respondent_id, count(DISTINCT lower(regexp_replace(label, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'))) AS n_assistants FROM responses WHERE coalesce(label NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), false) GROUP BY respondent_id)
SELECT CAST(n_assistants AS BIGINT) AS n_assistants, CAST(count(*) AS BIGINT) AS n_respondents FROM per GROUP BY n_assistants

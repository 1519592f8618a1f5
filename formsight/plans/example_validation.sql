-- Examples training cannot use, with the first reason that applies.
SELECT example_id, reason FROM (SELECT example_id, CASE WHEN features IS NULL THEN 'null_features' WHEN len(features) <> 12 THEN 'wrong_length'
       WHEN len(list_filter(features, lambda x: x IS NULL)) > 0 THEN 'null_element'
       WHEN len(list_filter(features, lambda x: isnan(x))) > 0 THEN 'nan_element'
       WHEN label IS NULL OR label NOT IN ('ChatGPT', 'Claude', 'Gemini') THEN 'bad_label' END AS reason FROM examples) WHERE reason IS NOT NULL

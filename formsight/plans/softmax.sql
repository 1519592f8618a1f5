-- Row-wise softmax of logged scores with the row maximum subtracted; NaN or +inf anywhere, or all -inf, gives NaN.
SELECT score_id,
  CASE WHEN scores IS NULL THEN NULL
       WHEN len(list_filter(scores, lambda x: x IS NULL)) > 0 THEN NULL
       WHEN len(scores) = 0 THEN scores
       WHEN len(list_filter(scores, lambda x: isnan(x) OR x = 'inf'::DOUBLE)) > 0
         OR len(list_filter(scores, lambda x: x <> '-inf'::DOUBLE)) = 0
         THEN list_transform(scores, lambda x: 'nan'::DOUBLE)
       ELSE list_transform(scores, lambda x: exp(x - list_max(scores)) / list_sum(list_transform(scores, lambda y: exp(y - list_max(scores)))))
  END AS probability
FROM logits

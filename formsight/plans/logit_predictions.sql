-- Predicted class and its softmax probability of every usable logged score row.
SELECT l.score_id, l.model_id, l.example_id,
  CASE WHEN ok THEN m.classes[list_position(l.scores, list_max(l.scores))] END AS prediction,
  CASE WHEN ok THEN 1.0 / list_sum(list_transform(l.scores, lambda y: exp(y - list_max(l.scores)))) END AS confidence
FROM (SELECT *, scores IS NOT NULL AND len(scores) > 0 AND len(list_filter(scores, lambda x: x IS NULL OR isnan(x) OR abs(x) = 'inf'::DOUBLE)) = 0 AS usable FROM logits) l
LEFT JOIN models m ON m.model_id = l.model_id,
LATERAL (SELECT l.usable AND m.classes IS NOT NULL AND len(l.scores) = len(m.classes) AS ok)

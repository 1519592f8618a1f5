-- Element-wise leaky_relu of every logged score row.
SELECT score_id, list_transform(scores, lambda x: CASE WHEN x IS NULL THEN NULL WHEN isnan(x) THEN x WHEN x > 0 THEN x ELSE 0.01 * x END) AS activated FROM logits

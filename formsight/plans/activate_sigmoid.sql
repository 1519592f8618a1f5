-- Element-wise sigmoid of every logged score row.
SELECT score_id, list_transform(scores, lambda x: 1.0 / (1.0 + exp(-x))) AS activated FROM logits

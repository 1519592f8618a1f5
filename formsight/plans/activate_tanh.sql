-- Element-wise tanh of every logged score row.
SELECT score_id, list_transform(scores, lambda x: tanh(x)) AS activated FROM logits

-- Learning rate per epoch of the 'cosine' tuning candidates.
SELECT CAST(candidate_id AS INTEGER) AS candidate_id, CAST(s AS INTEGER) AS epoch,
  CAST(coalesce(end_lr, 0.0) + (initial_lr - coalesce(end_lr, 0.0)) * (1 + cos(pi() * s / n_epochs)) / 2 AS DOUBLE) AS learning_rate
FROM (SELECT *, CAST(unnest(generate_series(0, n_epochs - 1)) AS DOUBLE) AS s FROM tuning_grid WHERE schedule = 'cosine' AND n_epochs > 0)

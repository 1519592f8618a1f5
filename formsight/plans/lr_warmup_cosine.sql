-- Learning rate per epoch of the 'warmup_cosine' tuning candidates.
SELECT CAST(candidate_id AS INTEGER) AS candidate_id, CAST(s AS INTEGER) AS epoch,
  CAST(CASE WHEN s < coalesce(warmup_steps, 500) THEN initial_lr * (s + 1) / coalesce(warmup_steps, 500)
    ELSE coalesce(end_lr, 0.0) + (initial_lr - coalesce(end_lr, 0.0)) * (1 + cos(pi() * (s - coalesce(warmup_steps, 500)) / (n_epochs - coalesce(warmup_steps, 500)))) / 2 END AS DOUBLE) AS learning_rate
FROM (SELECT *, CAST(unnest(generate_series(0, n_epochs - 1)) AS DOUBLE) AS s FROM tuning_grid WHERE schedule = 'warmup_cosine' AND n_epochs > 0)

-- Learning rate per epoch of the 'polynomial' tuning candidates.
SELECT CAST(candidate_id AS INTEGER) AS candidate_id, CAST(s AS INTEGER) AS epoch,
  CAST((initial_lr - coalesce(end_lr, 0.0)) * pow(1 - s / n_epochs, coalesce(power, 2.0)) + coalesce(end_lr, 0.0) AS DOUBLE) AS learning_rate
FROM (SELECT *, CAST(unnest(generate_series(0, n_epochs - 1)) AS DOUBLE) AS s FROM tuning_grid WHERE schedule = 'polynomial' AND n_epochs > 0)

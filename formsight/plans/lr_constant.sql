-- Learning rate per epoch of the 'constant' tuning candidates.
SELECT CAST(candidate_id AS INTEGER) AS candidate_id, CAST(s AS INTEGER) AS epoch,
  CAST(initial_lr AS DOUBLE) AS learning_rate
FROM (SELECT *, CAST(unnest(generate_series(0, n_epochs - 1)) AS DOUBLE) AS s FROM tuning_grid WHERE schedule = 'constant' AND n_epochs > 0)

"""Jobs over the survey, model and score tables; each takes a folder of tables."""

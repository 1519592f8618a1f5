-- Weights of every stored model, which the saved and reloaded copy must equal bit for bit.
SELECT model_id, layer, i, j, value FROM weights

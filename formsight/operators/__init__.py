"""DataFrame operators: ordinals and splits, nearest neighbours, dense networks, training."""

"""DataFrame operators for preprocessing, sampling, training, evaluation, scoring and mining."""

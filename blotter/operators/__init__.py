"""DataFrame-in, DataFrame-out operators for counting, ranking, sampling and model evaluation."""

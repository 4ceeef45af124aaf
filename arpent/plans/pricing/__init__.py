"""The price model: training data, features, training, release and scoring."""

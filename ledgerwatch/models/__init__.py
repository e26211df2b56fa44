"""Fraud models: training data, splits, tree ensembles and the isolation forest."""

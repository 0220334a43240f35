"""Gradient-boosted quantile trees, trained from histograms that Spark merges across tasks."""

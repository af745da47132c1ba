"""Regression trees, random forests and gradient boosting over binned features."""

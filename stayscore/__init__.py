"""Churn-risk analytics on Spark: validate, train, evaluate, promote, score, explain and monitor."""

__version__ = "0.2.0"

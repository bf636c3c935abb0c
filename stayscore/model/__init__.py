"""Churn model training, persistence, scoring and explainability."""

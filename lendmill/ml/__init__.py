"""Fraud and delinquency models: training datasets, training, model registry, scoring and explainability."""

"""Spark jobs for a retail lender's data warehouse and risk models."""

__version__ = "0.1.0"

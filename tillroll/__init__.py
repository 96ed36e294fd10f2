"""Spark ingestion, validation and reporting for retail orders, payments, customers and payroll."""

__version__ = "0.1.0"

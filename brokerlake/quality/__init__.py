"""Data quality checks and audits for raw tables, landed pages and models."""

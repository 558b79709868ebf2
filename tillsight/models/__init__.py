"""Churn classification and customer clustering, trained with MLlib on the full customer table."""

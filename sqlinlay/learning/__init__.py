"""Spark ML models trained on query files, link reviews and refresh runs."""

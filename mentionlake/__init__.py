"""Ingestion, sentiment analysis and reporting for news and social mentions of cryptocurrencies on Apache Spark."""

__version__ = "0.1.0"

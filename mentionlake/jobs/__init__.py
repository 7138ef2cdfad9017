"""Batch jobs that change the database or write output."""

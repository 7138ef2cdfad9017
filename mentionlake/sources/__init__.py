"""Readers and writers: landed tables, configuration, message logs and the database."""

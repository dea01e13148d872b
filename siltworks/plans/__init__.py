"""Batch jobs that load landed and staged rows into the history tables and maintain those tables."""

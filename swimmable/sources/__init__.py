"""Readers and writers: input tables, CSV files, the monitoring database and stored results."""

"""Data sources and sinks: tables, topics, uploaded files and stored results."""

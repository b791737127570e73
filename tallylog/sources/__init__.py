"""Data sources and sinks: topics, stored tables, the raw archive and CSV exports."""

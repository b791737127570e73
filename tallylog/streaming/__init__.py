"""Structured Streaming jobs.

Each job takes a stream of messages, its output tables, a checkpoint folder and a trigger, and
returns the started query. Restarting from the same checkpoint neither loses nor duplicates data.
"""

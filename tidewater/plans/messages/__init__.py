"""Parsing, hourly aggregation, archiving, and lateness and data loss checks for a topic of JSON messages."""

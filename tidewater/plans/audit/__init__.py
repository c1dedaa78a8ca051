"""Ingest nested responses from an audit system's web API into flat tables, bridge tables and merged target tables."""

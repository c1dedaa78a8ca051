"""The refresh history of a reporting service: current status, daily reports and export requests."""

"""Building blocks for Structured Streaming jobs: sources, sinks and restartable runs."""

"""State tracking for scheduled batches: the control table, high-water marks, run history and the task log."""

"""Feature engineering, data splitting, models and evaluation metrics."""

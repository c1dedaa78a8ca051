"""Monthly counts of breach victims: features, splits, forecasting models and simple baselines."""

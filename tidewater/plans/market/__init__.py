"""Market data pipelines for trades and prices: merging, gap filling, as-of joins, resampling and incremental updates."""

"""Writers for CSV, JSON Lines and metrics files consumed by downstream systems."""

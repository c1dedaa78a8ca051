"""Forum crawl pipelines: warehouse views, exports to keyed indexes, lookups, loads and account registration."""

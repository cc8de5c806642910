"""Where rows go: Parquet folders and catalog tables, written whole, by partition, or by merge."""

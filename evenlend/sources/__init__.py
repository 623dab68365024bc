"""Data sources and sinks: table schemas, raw input files, synthetic data, reports and persisted tables."""

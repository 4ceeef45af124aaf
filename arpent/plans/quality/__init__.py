"""Data quality: raw input profiling, anomaly detection and constraint checks on stored tables."""

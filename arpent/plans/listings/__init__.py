"""Listings pipeline with three layers: source (raw text), master (typed), golden (complete)."""

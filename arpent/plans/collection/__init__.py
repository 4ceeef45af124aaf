"""Data ingestion: sales files, listings parsed from scraped pages, and the shop census."""

"""Market statistics on stored sales and published listings, and comparisons between the two."""

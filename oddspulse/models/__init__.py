"""Models trained on the market tables."""

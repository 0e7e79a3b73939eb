"""Market basket analysis and recipe similarity."""

"""Market basket analysis and entity resolution for customer accounts."""

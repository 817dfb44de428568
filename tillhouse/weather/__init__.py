"""Daily weather per store: API extraction, fallback to sample data, landing and time series validation."""

"""Silver layer: typed, deduplicated and validated tables, each with a quarantine for rejected rows."""

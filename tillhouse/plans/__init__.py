"""The ingestion pipeline: from delivered files and source systems to validated Bronze tables."""

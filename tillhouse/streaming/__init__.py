"""Structured Streaming jobs over cart events, orders and payments.

Each job stores its checkpoint and tables under one target folder and resumes from there on
restart. Late events are never dropped, and results don't depend on micro-batch boundaries.
"""

"""Models trained on sales history: demand, return risk, segmentation, recommendations and anomaly detection.

Inputs are current records, one per id, except for the demand forecast, which counts orders across all their versions.
"""

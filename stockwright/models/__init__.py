"""Models trained on the order history.

Each model is fitted with aggregations and represented as a DataFrame, so it can be saved, loaded
and applied to new rows without retraining.
"""

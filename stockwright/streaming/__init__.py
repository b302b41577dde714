"""Tables maintained incrementally with Structured Streaming.

Each function takes streaming DataFrames and a folder, and returns a ``LiveTable``. Late data is
never dropped, so there are no watermarks, and the final table is independent of input order and
batching. State is kept in Spark's state store, where each micro-batch fetches only its own
keys.
"""

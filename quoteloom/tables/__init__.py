"""Tables and logs that are updated incrementally by merging batches in batch ID order."""

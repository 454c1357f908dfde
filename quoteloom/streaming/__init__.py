"""Structured Streaming jobs.

Each ``start_...`` function takes streaming DataFrames, output datasets and a checkpoint directory,
and returns the running query. With a trigger interval (``every``), such as "30 seconds", the query
runs indefinitely; otherwise it processes the available input and stops. Restarting with the same
directories resumes from the checkpoint, and a batch replayed after a crash is written and counted
exactly once.
"""

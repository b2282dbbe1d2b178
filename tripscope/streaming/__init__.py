"""Restartable Structured Streaming jobs.

Each job reads files as they land in a folder, applies the same DataFrame
operators as its batch counterpart, and keeps its progress in a checkpoint
folder on shared storage, so it can be stopped after any committed micro-batch
and restarted without losing or doubling rows.
"""

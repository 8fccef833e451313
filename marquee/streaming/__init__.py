"""Structured Streaming versions of the weekly jobs.

Each stream keeps its progress in a checkpoint folder and writes every
micro-batch's changed keys to a batch-numbered folder of a log table, so a
restarted stream that replays a batch overwrites the same folder instead of
adding rows twice.
"""

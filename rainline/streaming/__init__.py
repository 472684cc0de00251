"""Structured Streaming jobs.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch with ``foreachBatch`` into ``<sink>/batch_id=<n>``, overwriting
only that batch's folder: a batch replayed after a restart replaces its own
output, so each input row is emitted exactly once.
"""

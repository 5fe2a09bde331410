"""Structured Streaming jobs.

Every job reads its source with ``readStream``, keeps its progress in a
checkpoint, and applies each micro-batch with ``foreachBatch``.  A batch
writes its result as a new version keyed by the batch id, never over a
version a reader may use, and skips a version that already exists
complete, so a batch replayed after a failure or restart has no second
effect.
"""

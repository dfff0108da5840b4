"""Structured Streaming jobs over arriving snapshot documents.

Every job reads delivered documents as a file stream with a declared schema,
keeps its progress in a checkpoint, supports a one-shot `availableNow` run
(backfill) or a processing-time trigger, and reuses the batch operators.
"""

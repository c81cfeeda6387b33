"""Structured Streaming jobs over landing folders.

Every job reads its landing folder as a file stream with a checkpoint, so a
restart resumes after the last committed micro-batch and never reads a landed
file twice. Outputs are written from ``foreachBatch`` into folders keyed by the
batch id with overwrite, so a micro-batch replayed after a failure replaces its
own earlier partial output instead of adding to it.
"""

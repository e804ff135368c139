"""Structured Streaming jobs over landed message files and the prediction log.

Every job writes through a checkpoint, so a stopped job resumes where it
left off. Jobs that write from ``foreachBatch`` put each micro-batch's
output under its own ``batch_id`` partition and overwrite only that
partition, so a batch replayed after a failure replaces its earlier output
instead of adding to it.
"""

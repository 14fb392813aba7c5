"""Continuous versions of the order, customer and article loads on Structured Streaming.

Every query keeps its progress in a checkpoint folder, so a stopped query restarts where it
left off. Sinks are exactly-once: the Parquet file sink commits each micro-batch through its
log, and ``foreachBatch`` merges are written so that replaying a micro-batch changes nothing.
"""

"""Structured Streaming jobs over landed claim and question files.

Every job keeps its progress in a checkpoint folder inside the session's shared
work folder. Sinks are exactly-once: Spark's file sink (which records committed
batches in its own log), or ``foreachBatch`` writes that replace the batch's own
folder, so a batch replayed after a failure lands once.
"""

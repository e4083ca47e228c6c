"""Streaming ingestion, the live review queue, fraud and missing-score alerts, and the label table.

Streams use a fixed schema and a checkpoint location, so a restarted job
resumes where it stopped. Each micro-batch writes only into its own
``batch=<id>`` folder and replaces it when Spark re-runs the batch after a
failure, which makes the sinks idempotent without deleting anything else.
"""

"""Structured Streaming jobs.

Each job reads from a live folder or Kafka topic (``feeds.Live``) or, if none is given, replays the data folder's
stored table in micro-batches. Checkpoints and result tables are written to the job's ``output`` folder; restarting a
job with the same folder resumes from its checkpoint.
"""

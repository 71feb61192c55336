"""Structured Streaming jobs.

Sources are folders of files that keep receiving new files; each job reads only files it has
not processed (the file source's offset log), keeps its running state in Spark's fault-tolerant
state store and writes through sinks that are idempotent per micro-batch, so a job stopped at any
point resumes from its checkpoint without losing or repeating a row.
"""

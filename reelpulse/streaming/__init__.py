"""Structured Streaming forms of the jobs.

Every job reads raw broker messages as an unbounded stream (any source whose
rows carry ``message_id``, ``publish_time`` and ``data``), reuses the batch
operators for decoding, filtering, fan-out and scoring, keeps its running
state in the checkpoint, and appends results to a table.  Restarting a query
with the same checkpoint resumes where it stopped without repeating or losing
rows.
"""

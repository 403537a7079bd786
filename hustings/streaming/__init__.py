"""Structured Streaming jobs over archive lines.

Every job needs a checkpoint folder on shared storage; restarting a query
with the same checkpoint resumes after the last committed micro-batch, so no
line is lost or counted twice. Sinks are either Spark's exactly-once file
sink, or ``foreachBatch`` writers that append to one folder per batch id;
their rows are deterministic and keyed, so a batch replayed after a failure
only repeats identical rows, which the readers resolve.
"""

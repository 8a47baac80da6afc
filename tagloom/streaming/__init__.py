"""Structured Streaming jobs.

Each job takes a streaming DataFrame (from files, Kafka or any source), the
output table paths and a checkpoint folder, and returns the started
``StreamingQuery``.  Progress and operator state live in the checkpoint, so
a stopped job restarts where it left off.  Outputs are written per
micro-batch id (append tables) or merged with the batch id recorded
(keyed tables), so a replayed micro-batch never adds rows twice.
"""

"""Structured Streaming forms of the stateful jobs.

Inputs are replayable file streams (or a topic through the Kafka source);
per-key state lives in Spark's state store and survives restarts from the
checkpoint; sinks are idempotent per micro-batch, so a replayed batch after
a failure rewrites the same output instead of adding to it.
"""

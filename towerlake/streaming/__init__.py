"""Structured Streaming jobs.

Rows can arrive days late and must never be dropped, which rules out watermarks. State that grows with input
volume is therefore kept in date-partitioned tables instead of the executors' state store, and each micro-batch
touches only its own dates. Every job is idempotent when Spark retries a micro-batch after a failure.
"""

"""Structured Streaming jobs.

Every job takes a streaming DataFrame and a `state_dir`, and returns the started query. With `interval_seconds` it runs
until stopped; otherwise it stops after processing the available data. When restarted with the same `state_dir`, it
resumes from its checkpoint, and a batch that Spark replays after a failure is applied only once.

No job drops late rows, so none uses a watermark. State is kept in tables instead of Spark's state store. For additive
results, a batch writes only its partial aggregates; otherwise it reads only the affected hours and keys.
"""

"""Structured Streaming jobs that incrementally update stored tables as files arrive.

No job uses a watermark, so late data is never dropped. The final tables match the batch results
regardless of arrival order, micro-batch boundaries and restarts.
"""

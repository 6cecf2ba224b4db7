"""Structured Streaming jobs that incrementally update stored tables as payments arrive.

Payments can arrive months late and none may be dropped, so there is no watermark, and Spark's state store
could never evict state. The jobs therefore keep their state in their output tables. Each table converges to
its batch equivalent, regardless of arrival order and micro-batch boundaries.
"""

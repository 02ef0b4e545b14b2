"""Structured Streaming jobs that keep stored tables up to date.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``, so the caller chooses the
source, trigger and checkpoint. Trips can arrive weeks late, so no job uses a watermark. All jobs
are idempotent: replaying a micro-batch after a failure leaves their tables unchanged.
"""

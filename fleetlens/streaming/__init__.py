"""Structured Streaming versions of the feeds that arrive continuously.

Each feed has two steps. ``prepare`` is stateless and runs in the streaming query plan, so its filters can be pushed
down to the scan. ``apply`` writes one prepared micro-batch to the tables and must be idempotent, since a batch can
be replayed.
"""

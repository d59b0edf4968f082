"""Structured Streaming jobs that incrementally update tables as files and records arrive.

Fetches can arrive weeks late and must still be processed, so no job uses a watermark. Micro-batches
can be replayed without data loss or duplicates, and results do not depend on batch boundaries.
"""

"""Structured Streaming jobs for catalogue rows and files.

Late data must be processed however late it arrives, so no job sets a watermark. To keep executor state
bounded, jobs persist their state in tables, written idempotently by batch ID.
"""

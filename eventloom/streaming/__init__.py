"""Structured Streaming jobs over a stream of messages.

Each job returns a configured `DataStreamWriter`; the caller chooses the trigger and starts it.
Jobs checkpoint to their warehouse and are idempotent: rerunning a batch doesn't duplicate output.
"""

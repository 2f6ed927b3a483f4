"""Structured Streaming jobs over the raw table and the landing zone.

Every stream runs with a checkpoint, so a stopped job resumes where it left off.
Sinks are idempotent per micro-batch (keyed merges or overwrites), which turns the
engine's at-least-once batch replay after a failure into exactly-once results.
"""

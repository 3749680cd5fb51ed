"""Structured Streaming versions of the continuous jobs.

Each job reads a landing folder as a stream, keeps its state in a
checkpoint, and writes results that a restart neither loses nor repeats.
"""

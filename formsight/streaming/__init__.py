"""Structured Streaming jobs: ingest and score survey data as it arrives.

Every job reads a file source, keeps its progress in a checkpoint folder and
writes to an exactly-once sink, so a stop and restart neither loses nor repeats
input.
"""

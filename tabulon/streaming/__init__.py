"""Structured Streaming jobs over landing folders of files.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it left
off; the trigger defaults to processing all files present and stopping (``availableNow``), and
a deployment passes a processing-time trigger to keep it running.
"""

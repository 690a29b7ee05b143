"""Incremental loaders built on Structured Streaming file sources.

Every loader records its progress in a checkpoint folder, so it can be
stopped and restarted at any point without loading a file twice.  Loaders run
with ``trigger(availableNow=True)``: each run processes what has arrived and
stops, which suits scheduled micro-batch loads.
"""

"""Structured Streaming jobs: slice files and call-log files as they land.

Every job reads a landing folder with the file source (files are taken in
modification-time order), keeps its progress in a checkpoint location, and
writes to a sink that is exactly-once across restarts: the file sink's own
commit log, or ``foreachBatch`` writes keyed by batch id.
"""

"""Streaming jobs that incrementally update result tables as logs and checks arrive."""

"""Structured Streaming forms of the jobs: builders of streaming DataFrames and their sinks."""

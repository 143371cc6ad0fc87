"""Incremental checking of newly arriving interviews with Structured Streaming."""

from fieldqc.streaming.incremental import committed, incremental_checks, with_source_file

__all__ = ["committed", "incremental_checks", "with_source_file"]

"""Structured Streaming forms of the operators: runners, stateful processors
and streaming jobs."""

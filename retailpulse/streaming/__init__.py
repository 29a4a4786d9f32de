"""Structured Streaming jobs that keep the reports current as order rows arrive."""

"""Structured Streaming jobs that keep the register's tables current."""

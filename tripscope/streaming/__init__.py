"""Structured Streaming jobs that keep the clean log and derived tables current."""

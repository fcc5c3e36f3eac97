"""Structured Streaming jobs that keep the histories current while rows land."""

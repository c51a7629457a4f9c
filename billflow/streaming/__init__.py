"""Structured Streaming jobs that keep a store current as data arrives."""

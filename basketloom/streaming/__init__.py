"""Structured Streaming jobs that incrementally update tables from orders, requests and cart events."""

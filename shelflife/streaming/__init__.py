"""Structured Streaming jobs that incrementally update listings, cutoffs and alerts between batch runs."""

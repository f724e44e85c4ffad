"""Structured Streaming jobs for the upload and prediction feeds."""

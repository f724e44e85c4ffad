"""Readers and writers for corpora, networks, models, predictions and run records."""

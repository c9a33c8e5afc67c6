"""Batch and streaming readers for the input tables, and decoders for their raw JSON."""

"""Readers for the event tables and the raw lake, batch and streaming."""

"""Readers and writers: explicit schemas, file formats and the warehouse tables."""

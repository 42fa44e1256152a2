"""Transformations from requests, responses and registries to warehouse rows."""

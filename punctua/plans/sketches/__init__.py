"""Metrics over the full history, computed from bounded-size sketches."""

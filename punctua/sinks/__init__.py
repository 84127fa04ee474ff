"""Sinks that publish reports and tables without exposing partial writes to readers."""

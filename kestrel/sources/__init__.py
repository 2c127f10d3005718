"""Typed readers, loaders with quarantine, and sinks."""

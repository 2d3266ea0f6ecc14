"""Data sources and sinks: input tables, CSV folders, scratch storage and the warehouse."""

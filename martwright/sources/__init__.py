"""Data sources and sinks: landing tables, persisted tables, views and shared scratch storage."""

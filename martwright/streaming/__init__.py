"""Streaming jobs that update tables as landing files arrive.

Each job takes one or more streams from :func:`feeds.read_landing_stream`, a target namespace and a checkpoint
directory, and returns the started query. By default the query processes the available data and stops. Restarting
from the same checkpoint, after a clean shutdown or a crash, neither loses nor duplicates rows.
"""

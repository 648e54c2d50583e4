"""Annual panel data on hospitals that treat strokes, and the capacity forecast derived from it."""

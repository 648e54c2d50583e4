"""Material pricing, valuation and where-used analysis."""

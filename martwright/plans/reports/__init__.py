"""Report tables that are reloaded from catalog views."""

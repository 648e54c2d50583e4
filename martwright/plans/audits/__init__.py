"""Data quality checks for landing table issues that silently duplicate or drop mart rows or leave them blank."""

"""Table schemas, the store loader and the current-version views."""

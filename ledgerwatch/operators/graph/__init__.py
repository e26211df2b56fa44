"""Graph scans over the account graph held as an edge DataFrame."""

"""Customer analytics: value, lifecycle, returns and market basket analysis."""

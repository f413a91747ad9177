"""Campaign audience selection, coverage and overlap analysis."""

"""DataFrame-in, DataFrame-out operators over the forum tables."""

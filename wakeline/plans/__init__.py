"""Query plan helpers that preserve parallelism when data is skewed toward one source, run or key."""

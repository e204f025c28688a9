"""Reusable distributed operators: latest-version dedup, global ranking, exact quantiles, versioned tables."""

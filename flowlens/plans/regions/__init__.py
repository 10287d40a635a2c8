"""Gateway region analysis: failure rates, outages, feed gaps and correlated failures."""

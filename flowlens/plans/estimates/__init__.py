"""Bounded-error approximations for queries that are memory-intensive to compute exactly."""

"""Incident detection, clustering and root cause analysis."""

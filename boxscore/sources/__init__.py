"""Typed scans of the survey tables and the sinks that stage results."""

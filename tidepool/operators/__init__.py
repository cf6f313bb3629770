"""Operators Spark lacks as one call, composed from DataFrame operations so
that they stay skew-safe and fully distributed."""

"""Structured Streaming jobs over the interaction stream, the change feed and
landed files.  Every query checkpoints its progress and state, so a stopped
query resumes without losing or double-counting rows, and every sink write
is idempotent per micro-batch."""

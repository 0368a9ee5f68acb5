"""Spark runtime utilities: session configuration, shared scratch storage and checkpoints."""

"""Approximate queries and sampling. Each has a documented error and is deterministic for a given seed."""

"""Approximate queries over compact sketches, for when exact results are too expensive."""

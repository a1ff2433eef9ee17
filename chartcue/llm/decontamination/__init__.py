"""Detect documents that contain exact or near-duplicate matches of benchmark items."""

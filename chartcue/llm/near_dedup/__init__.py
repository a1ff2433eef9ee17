"""Cluster near-duplicates: circulant MinHash candidates, verified by exact Jaccard similarity."""

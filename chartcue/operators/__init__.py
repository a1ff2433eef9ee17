"""Domain-agnostic DataFrame operators.

Every operator assumes that keys may be heavily skewed, and documents how it avoids sending all
rows for a hot key to a single task.
"""

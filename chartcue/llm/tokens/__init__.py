"""Text tokenization and token id storage.

A document's token ids are packed into one binary value of little-endian unsigned integers. Spark
treats it as an opaque blob, and a data loader can read it with `numpy.frombuffer`.
"""

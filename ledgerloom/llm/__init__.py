"""Prepare a text corpus for language-model training: extract, filter, deduplicate, mix, shard.

Nothing else in the library depends on this package. In addition to PySpark, PyArrow and NumPy 2,
it requires ``xxhash`` and ``zstandard`` on every executor.
"""

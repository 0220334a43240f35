"""Operators that prepare a text corpus for language model training.

All operators handle these edge cases the same way; their docstrings cover any others:

- A document's key is the combination of its id and text, so ids may be null or duplicated.
- Unused columns pass through, regardless of their names. An input column with the same name as an
  output column is overwritten.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to the directory set by ``spark.checkpoint.dir``. Inputs may be read more than once,
so they must be deterministic.
"""

"""Operators that prepare a text corpus for training language models.

All operators handle edge cases as follows; each operator's docstring lists any additional rules.

- A function named ``with_...`` returns every input row once, with all its columns and the result
  columns. An input column with the same name as a result column is replaced.
- Duplicate rows and rows with duplicate or null ids are preserved as separate rows. Empty input
  produces an empty result with the usual schema.
- Null text is treated as empty, and each text is always read in full by a single task. Offsets are
  zero-based, end-exclusive and measured in code points.
"""

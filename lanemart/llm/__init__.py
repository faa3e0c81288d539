"""Operators that preprocess a text corpus for language model training.

All operators follow these conventions, in addition to those documented in each module:

- Null text is treated as an empty string, and invalid UTF-8 is decoded with replacement characters.
- Documents are processed in full, regardless of length. Empty input produces an empty result.
- An operator reads only the columns it specifies. When it adds columns to its input, existing
  columns with the same names are overwritten, and all others pass through unchanged.
"""

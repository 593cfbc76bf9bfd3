"""Operators that prepare a text corpus for training language models.

The rest of the library does not depend on this package. Operators that add columns overwrite input
columns of the same name and preserve all others. Each text is loaded in full, so task memory scales
with the longest text. Invalid UTF-8 bytes are treated as U+FFFD.
"""

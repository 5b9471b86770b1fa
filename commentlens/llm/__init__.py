"""Corpus preparation for language-model training: filtering, deduplication, archiving, sharding and encoding.

The rest of the library doesn't depend on this package. Unless documented otherwise, operators follow these rules:

* Null text is treated as empty, and text is never truncated.
* Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
* Unused columns pass through. An input column with the same name as a result column is overwritten.
"""

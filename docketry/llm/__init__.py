"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column; sharding and mixing also read ``source``. Any value
may be null and rows may be duplicated. Extra columns never affect the result, regardless of their names. Operators that
return their input columns pass them through unchanged, but overwrite any that share a name with an output column.

Parquet does not validate that strings are UTF-8, and crawled text is often malformed. Operators that process words or
characters treat each invalid byte sequence as U+FFFD. Rewritten text is returned with the same replacement applied.
"""

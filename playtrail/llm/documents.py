"""Column expressions shared by the operators that read document tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: bigint, text_hash: int>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    # Match the stored key type exactly: a cast in the join would cause an extra shuffle.
    return F.struct("doc_id", F.hash(text_or_empty())).cast(KEY_TYPE)

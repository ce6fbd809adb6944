"""Words and word windows of texts, as the corpus operators count them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space; anything between is a word.
WHITE = " \t\n\x0b\x0c\r"


def words_of(text: Column) -> Column:
    """The words of ``text``, split at ASCII white space; NULL for NULL."""
    return F.array_remove(F.split(text, r"\s+"), "")


def window_hashes(hashes: Column) -> Column:
    """One hash for every 3-word window, from the words' hashes."""
    windows = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    return F.slice(windows, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))

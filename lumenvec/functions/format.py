"""Column functions that format search hits for reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def preview(text: Column | str, chars: int) -> Column:
    """The first ``chars`` characters followed by ``...``; NULL stays NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.isNotNull(), F.concat(F.substring(text, 1, chars), F.lit("...")))


def score_text(similarity: Column | str, decimals: int = 4) -> Column:
    """A score with a fixed number of decimals; NULL stays NULL instead of ``null``."""
    s = F.col(similarity) if isinstance(similarity, str) else similarity
    return F.when(s.isNotNull(), F.format_string(f"%.{decimals}f", s))

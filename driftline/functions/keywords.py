"""Keyword routing: first listed keyword contained in a line, case-sensitive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords the log-routing jobs use, in priority order, and the label for no match.
ROUTING_KEYWORDS = ("timeout", "retry", "denied")
DEFAULT_LABEL = "Unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_keyword_label(line, keywords: Sequence[str] = ROUTING_KEYWORDS, default: str | None = DEFAULT_LABEL) -> Column:
    """Label of a line: the first keyword in list order that occurs in it as a substring.

    List order decides, not position in the line, so this is a CASE chain and
    not a regex alternation (which would return the leftmost match).
    """
    s = _col(line)
    expr = None
    for kw in keywords:
        cond = F.contains(s, F.lit(kw))
        expr = F.when(cond, F.lit(kw)) if expr is None else expr.when(cond, F.lit(kw))
    if expr is None:
        return F.lit(default).cast("string")
    return expr if default is None else expr.otherwise(F.lit(default))


def contained_keywords(line, keywords: Sequence[str] = ROUTING_KEYWORDS) -> Column:
    """All keywords that occur in the line, in list order."""
    s = _col(line)
    return F.array_compact(F.array(*[F.when(F.contains(s, F.lit(kw)), F.lit(kw)) for kw in keywords]))

"""Tokens of review text and the complaint vocabulary.

Tokens are pieces of the text between runs of ASCII whitespace (space, tab, newline,
carriage return, form feed, vertical tab). There is no case folding, stemming or
punctuation removal, so ``Room``, ``rooms`` and ``room,`` are not ``room``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default complaint keywords matched in negative reviews.
COMPLAINT_KEYWORDS = (
    "backyard", "room", "clean", "hotel", "aircondition", "window", "floor", "dirty", "tv", "fridge",
    "restaurant", "food", "breakfast", "lunch", "dinner", "neighbors", "noisy", "door", "smell", "glass",
    "shower",
)

# Runs of the six ASCII whitespace characters, except a lone space, which needs no
# rewriting before a split at spaces (a Java regular expression).
WHITESPACE_TO_NORMALIZE = "(?: [ \\t\\n\\x0B\\f\\r]|[\\t\\n\\x0B\\f\\r])[ \\t\\n\\x0B\\f\\r]*"


def tokens(text: Column) -> Column:
    """Whitespace-separated pieces of ``text``; empty pieces at the edges are kept.

    Runs of whitespace become one space (a cached pattern; lone spaces are left as
    they are) and the text is split at that single character, which Java splits
    without compiling a pattern per row.
    """
    return F.split(F.regexp_replace(text, WHITESPACE_TO_NORMALIZE, " "), " ", -1)

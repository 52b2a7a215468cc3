"""Review tags.

The site stores a review's tags as one text such as
``[' Leisure trip ', ' Couple ', ' Stayed 2 nights ']``; some rows use a plain comma
list (``Couple,Leisure trip,,``). A tag list is parsed by splitting at every comma
(quotes are not special), dropping trailing empty fields, and cleaning each field:
every character other than an ASCII letter or digit becomes a space, then the outer
spaces are stripped. Case, inner runs of spaces, empty tags and repeats are kept, so
``''`` and ``'[]'`` give one empty tag, ``',,'`` gives none and null gives none.

The parse works on the whole text first: trailing commas are cut and every
character other than a letter, digit, comma or space becomes a space, in one
``regexp_replace`` whose compiled pattern Spark reuses. Since cleaning keeps the
commas in place, splitting the cleaned text at its commas (a single character, which
needs no pattern) and trimming each piece yields the same tags as splitting first
and cleaning each field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_list(tags: Column) -> Column:
    """The cleaned tags of a row, in order, repeats kept (null for a null text)."""
    only_commas = tags.rlike("^,+\\z")
    # A space already is a space: leaving it out of the class saves most replacements.
    blanked = F.regexp_replace(F.regexp_replace(tags, ",+\\z", ""), "[^a-zA-Z0-9, ]", " ")
    fields = F.transform(F.split(blanked, ",", -1), lambda field: F.trim(field))
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(fields)


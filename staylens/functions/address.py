"""Hotel addresses and the keys derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hotel_country(address: Column) -> Column:
    """The last word of an address, taken as the hotel's country.

    Trailing spaces are removed first, so ``"... Paris France "`` gives ``France``; a
    country of two words keeps only its last (``United Kingdom`` gives ``Kingdom``). An
    address of only spaces gives ``" "``, an empty one ``""`` and null gives null.
    """
    only_spaces = address.rlike("^ +\\z")
    return F.when(only_spaces, F.lit(" ")).otherwise(F.substring_index(F.rtrim(address), " ", -1))


def padded(name: str) -> Column:
    """A nationality as stored by the site: the name with one space on each side."""
    return F.lit(f" {name} ")

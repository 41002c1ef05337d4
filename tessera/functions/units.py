"""Byte sizes to and from text, base 1024."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size units and their powers of 1024.
UNITS = ("b", "kb", "mb", "gb", "tb", "pb")


def parse_size(text: Column) -> Column:
    """A size such as '512mb', '1.5 GB' or '42' (bytes) as a number of bytes; null when unreadable."""
    t = F.lower(F.trim(text))
    num = F.regexp_extract(t, r"^([0-9]+(?:\.[0-9]+)?)\s*([kmgtp]?b)?$", 1)
    unit = F.regexp_extract(t, r"^([0-9]+(?:\.[0-9]+)?)\s*([kmgtp]?b)?$", 2)
    power = F.coalesce(*[F.when(unit == u, F.lit(i)) for i, u in enumerate(UNITS)], F.lit(0))
    return F.when(num != "", (num.cast("double") * F.pow(F.lit(1024.0), power)).cast("bigint"))


def format_bytes(n: Column, decimals: int = 2) -> Column:
    """A byte count as text in the largest unit below it, e.g. 1536 -> '1.50 KB'."""
    power = F.least(F.floor(F.log(1024.0, F.greatest(n.cast("double"), F.lit(1.0)))), F.lit(len(UNITS) - 1))
    label = F.element_at(F.array(*[F.lit(u.upper()) for u in UNITS]), (power + 1).cast("int"))
    return F.concat(F.format_number(n / F.pow(F.lit(1024.0), power), decimals), F.lit(" "), label)

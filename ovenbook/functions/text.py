"""Text normalization for names and ingredients."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACES = " \N{NO-BREAK SPACE}"


def tidy(entry: Column) -> Column:
    """Trim and lowercase an ingredient or label, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(entry)), F.lit(""))


def normalize_distinct(entries: Column) -> Column:
    """Normalize and deduplicate array entries, dropping nulls and blanks."""
    return F.array_distinct(F.array_compact(F.transform(entries, tidy)))


def plain_name(name: Column) -> Column:
    """Normalize a pizza name to the menu format: lowercase, trimmed, with spaces replaced by underscores."""
    return F.replace(F.btrim(F.lower(name), F.lit(_SPACES)), F.lit(" "), F.lit("_"))

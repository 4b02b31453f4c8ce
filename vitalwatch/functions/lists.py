"""List cells stored as bracketed text, such as ``['hypertension', 'asthma']``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ITEM = r"""(?:'[^']*'|"[^"]*")"""
# Square brackets around zero or more quoted items separated by commas with optional spaces.
LIST_TEXT_PATTERN = rf"^\[\s*(?:{_ITEM}(?:\s*,\s*{_ITEM})*)?\s*\]$"


def is_list_text(text: Column) -> Column:
    """True when the text is a well-formed list cell; false for null or other text."""
    return F.coalesce(text.rlike(LIST_TEXT_PATTERN), F.lit(False))


def parse_list_text(text: Column) -> Column:
    """List text to ``array<string>``; items keep their text and order. Null unless well formed."""
    quoted = F.regexp_extract_all(text, F.lit(_ITEM), 0)
    items = F.transform(quoted, lambda q: F.substring(q, F.lit(2), F.length(q) - 2))
    return F.when(is_list_text(text), items)


def format_list_text(items: Column) -> Column:
    """``array<string>`` to list text: ``[`` then single-quoted items joined by ``, `` then ``]``."""
    quoted = F.transform(items, lambda s: F.concat(F.lit("'"), F.coalesce(s, F.lit("None")), F.lit("'")))
    return F.when(items.isNotNull(), F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]")))

"""Text column functions: white space, vessel keys, header and field names.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.config import LIST_SPACE_ESCAPE

# White space as Python's str.isspace sees it: the Unicode White_Space set
# plus the four information separators U+001C..U+001F.
WHITESPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_WS_RUN = "(?U)" + WHITESPACE_CLASS + "+"
_WS_EDGES = "(?U)^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode white space included.

    ``trim`` removes only the ASCII space, so a non-breaking space or a tab
    would survive it.
    """
    return F.regexp_replace(_col(c), _WS_EDGES, "")


def collapse_whitespace(c: Column | str) -> Column:
    """Turn every white-space run into one space and strip the ends."""
    return strip_edges(F.regexp_replace(_col(c), _WS_RUN, " "))


def canonical_key(c: Column | str) -> Column:
    """Canonical vessel key: edges stripped, one trailing ``.0`` dropped.

    Spreadsheet exports write numeric keys as ``5000605.0``; the key is the
    same vessel as ``5000605``.  An empty result is null, so a canonical key
    is never the empty string.
    """
    stripped = strip_edges(F.regexp_replace(strip_edges(c), r"\.0$", ""))
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def join_key(c: Column | str) -> Column:
    """Null-safe equi-join column for a canonical key.

    Canonical keys are never empty, so mapping null to ``''`` makes plain
    equality behave as null-safe equality while keeping a hashable key.
    """
    return F.coalesce(_col(c), F.lit(""))


def normalize_header(header: Column | str, col_no: Column | str) -> Column:
    """Sheet header to column name: strip, lower-case, spaces to ``_``.

    Dots and other characters stay.  A missing or empty header becomes
    ``unnamed:_<col_no - 1>``.
    """
    name = F.replace(F.lower(strip_edges(header)), F.lit(" "), F.lit("_"))
    unnamed = F.concat(F.lit("unnamed:_"), (_col(col_no) - 1).cast("string"))
    return F.when(_col(header).isNull() | (_col(header) == ""), unnamed).otherwise(name)


def decode_field_name(c: Column | str) -> Column:
    """List field name with the ``_x0020_`` space escape turned into ``_``."""
    return F.replace(_col(c), F.lit(LIST_SPACE_ESCAPE), F.lit("_"))


def distinct_names(names: Sequence[str], taken: Sequence[str] = (), suffix: str = "_field",
                   match_case: bool = False) -> list[str]:
    """Column names for ``names``, all different from one another and from ``taken``.

    A name stays as it is unless an earlier one, or one in ``taken``, equals
    it; then ``suffix`` is added until it is free.  Case does not tell names
    apart unless ``match_case`` is set.
    """
    fold = (lambda name: name) if match_case else str.lower
    used, kept = set(map(fold, taken)), []
    for name in names:
        kept.append(None if fold(name) in used else name)
        used.add(fold(name))
    for place, name in enumerate(names):
        if kept[place] is None:
            while fold(name) in used:
                name += suffix
            kept[place] = name
            used.add(fold(name))
    return kept

"""Text columns: trimming, splitting, recoding, URLs and ids.

Everything here is a Catalyst expression, so it runs inside whole-stage code
generation over whole tables.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Trim Unicode white space (tabs, no-break spaces, ...) from both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def nullif_empty(c) -> Column:
    return F.nullif(_col(c), F.lit(""))


def suffix_after(c, marker: str) -> Column:
    """Text after the last ``marker``; the whole text when it is absent."""
    return F.substring_index(_col(c), marker, -1)


def split_to_columns(c, sep: str, index: int) -> Column:
    """Piece ``index`` (0-based) of ``c`` split at the first ``sep``; the rest stays whole."""
    parts = F.split(_col(c), re.escape(sep), 2)
    return F.get(parts, index)


def recode(c, mapping: dict[str, str]) -> Column:
    """Whole-value replacement; values not in ``mapping`` stay."""
    column = _col(c)
    out = None
    for old, new in mapping.items():
        out = F.when(column == old, F.lit(new)) if out is None else out.when(column == old, F.lit(new))
    return column if out is None else out.otherwise(column)


def split_camel_case(c) -> Column:
    """A space at each lower-to-upper letter boundary: ``EBikeRide`` gives ``EBike Ride``."""
    return F.regexp_replace(_col(c), r"([a-z])([A-Z])", "$1 $2")


def extract_content_id(url) -> Column:
    """Text after the leftmost ``v=``, ``list=`` or ``/post/``, up to ``&``; NULL if none."""
    return F.nullif(F.regexp_extract(_col(url), r"(?:v=|list=|/post/)([^&]*)", 1), F.lit(""))


def extract_channel_id(url) -> Column:
    """Text after ``channel/``, up to ``&``; NULL if none."""
    return F.nullif(F.regexp_extract(_col(url), r"channel/([^&]*)", 1), F.lit(""))


def build_url(prefix: str, id_col, suffix: str = "") -> Column:
    """``prefix + id + suffix``; NULL when the id is NULL."""
    return F.concat(F.lit(prefix), _col(id_col), F.lit(suffix))


def first_available(df, cols: list[str]) -> Column:
    """First non-NULL of the listed (possibly nested) columns that exist in ``df``."""
    present = [c for c in cols if _has_path(df.schema, c)]
    if not present:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.col(c) for c in present])


def _has_path(schema, dotted: str) -> bool:
    current = schema
    for part in dotted.split("."):
        names = {f.name: f for f in getattr(current, "fields", [])}
        if part not in names:
            return False
        current = names[part].dataType
    return True


def defang_text(c) -> Column:
    """Bracket the ``://`` of http and https links; put ``'`` before a leading ``=``.

    Keeps free text from being read as live links or spreadsheet formulas.
    """
    text = F.regexp_replace(_col(c), r"(https?)://", "$1[://]")
    return F.when(text.startswith("="), F.concat(F.lit("'"), text)).otherwise(text)


def composite_key(*cols) -> Column:
    """Concatenate key parts with no separator; NULL parts count as empty."""
    return F.concat(*[F.coalesce(_col(c), F.lit("")) for c in cols])


def combine_date_time(date_col, time_col) -> Column:
    """``date + ' ' + time``, upper-cased, keeping letters, digits, ':', '-' and space."""
    joined = F.upper(F.concat(_col(date_col), F.lit(" "), _col(time_col)))
    return F.regexp_replace(joined, r"[^A-Z0-9: \-]", "")


def html_unescape(c) -> Column:
    """Decode every HTML entity, named or numeric, once: ``&amp;lt;`` gives ``&lt;``."""

    def decoded(texts):
        from html import unescape

        return texts.map(unescape, na_action="ignore")

    return F.pandas_udf(decoded, "string", functionType=F.PandasUDFType.SCALAR)(_col(c))


def strip_tags(c) -> Column:
    return F.regexp_replace(_col(c), r"<[^>]*>", "")


_CAMEL_BOUNDARY = re.compile(r"([a-z])([A-Z])")
_SPACE_RUN = re.compile(r"\s+")


def clean_column_name(name: str) -> str:
    """Trim, white-space runs to ``_``, ``_`` at lower-to-upper boundaries, lower case.

    Dots stay: ``sourceName`` gives ``source_name``, ``AsleepREM`` ``asleep_rem``.
    """
    name = _SPACE_RUN.sub("_", name.strip())
    name = _CAMEL_BOUNDARY.sub(r"\1_\2", name)
    return name.lower()

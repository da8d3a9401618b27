"""Text expressions: trimming, skill tokenization, header names and CSV records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of cell text: space, tab, CR and LF.
WHITESPACE = " \t\r\n"

# Separators between skills in free-text skill lists: comma, pipe, semicolon.
SKILL_SEPARATORS = "[,|;]"


def trim_ws(col: Column) -> Column:
    """Trim spaces, tabs, CR and LF at both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def blank_to_null(col: Column) -> Column:
    """NULL for NULL, empty or white-space-only text; otherwise the trimmed text."""
    return F.nullif(trim_ws(col), F.lit(""))


def skill_tokens(col: Column) -> Column:
    """Normalized skill tokens of a skill list.

    Double quotes are removed, the text is split on ``,``, ``|`` and ``;``, each
    piece is trimmed and lower-cased, and empty pieces are dropped. NULL stays NULL.
    """
    pieces = F.split(F.replace(col, F.lit('"'), F.lit("")), SKILL_SEPARATORS)
    return F.filter(F.transform(pieces, lambda t: F.lower(trim_ws(t))), lambda t: t != F.lit(""))


def top_token_list(col: Column) -> Column:
    """Case-sensitive skill pieces as the month's skill ranking reads them.

    Double quotes are removed, each `` | `` (space, pipe, space) becomes a comma,
    the text is split on commas and every piece is trimmed. A bare ``|`` or ``;``
    does not split.
    """
    text = F.replace(F.replace(col, F.lit('"'), F.lit("")), F.lit(" | "), F.lit(","))
    return F.transform(F.split(text, ","), lambda t: trim_ws(t))


def normalize_header(col: Column) -> Column:
    """A column name from a header cell.

    Lower-cased, stripped of leading and trailing Unicode white space, then every
    space and every dot becomes ``_``: ``S.No`` -> ``s_no``, ``S. No`` -> ``s__no``.
    """
    stripped = F.regexp_replace(F.lower(col), r"(?U)^\s+|\s+$", "")
    return F.translate(stripped, " .", "__")


def csv_record(cells: Column) -> Column:
    """One CSV record (without line ending) from an array of cells.

    NULL becomes an empty field. A field holding a comma, double quote, CR or LF
    is quoted with its inner quotes doubled; other fields are written unchanged.
    """
    def field(c: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        return (F.when(c.isNull(), F.lit(""))
                .when(c.rlike('[,"\r\n]'), quoted)
                .otherwise(c))
    return F.array_join(F.transform(cells, field), ",")

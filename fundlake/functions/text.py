"""Text normalisation, file name and id helpers for documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space and the separators U+001C to U+001F: the characters that Python's str.strip removes.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# (pattern, replacement) pairs, applied in order. The first skips single spaces to avoid rewriting clean text.
NORMALISATION_RULES = (
    ("[ \t\xa0]{2,}|[\t\xa0]", " "),
    ("\r\n?", "\n"),
    ("\n{3,}", "\n\n"),
)
BLANK_LINE_PATTERN = f"\n[{WHITE_SPACE}]*\n"
ID_SEPARATOR = "||"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace. Null becomes an empty string."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))


def normalize(text: Column | str) -> Column:
    """Collapse repeated spaces and blank lines, convert line endings to LF, and trim the text."""
    for pattern, replacement in NORMALISATION_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return strip(text)


def split_paragraphs(text: Column | str) -> Column:
    """Normalise the text and split it on blank lines into non-empty paragraphs, preserving order."""
    paragraphs = F.transform(F.split(normalize(text), BLANK_LINE_PATTERN), strip)
    return F.array_remove(paragraphs, "")


def file_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def content_id(*columns: str) -> Column:
    """Build a deterministic id: the hex MD5 of the columns as strings. Nulls become empty to preserve positions."""
    parts = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    return F.md5(F.concat_ws(ID_SEPARATOR, *parts))

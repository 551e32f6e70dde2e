"""Column functions for message text: UTF-8 repair and word splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property, as a Java regex class.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def utf8_text(col: Column | str) -> Column:
    """Bytes read as UTF-8; each maximal ill-formed subsequence becomes U+FFFD."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def is_blank(text: Column) -> Column:
    """True when the text is empty or only white space."""
    return text.rlike(f"^{WHITE_SPACE_CLASS}*$")


def split_at_spaces(text: Column) -> Column:
    """Tokens between single U+0020 spaces, as Java's ``String.split(" ")`` gives them.

    Leading and inner empty tokens stay, trailing empty tokens go, an empty
    text gives one empty token and a text of spaces only gives none. Other
    white space (tabs, newlines) stays inside the tokens.
    """
    trimmed = F.rtrim(text)  # removes trailing U+0020 only
    return (F.when((F.length(trimmed) == 0) & (F.length(text) > 0), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def split_at_white_space(text: Column) -> Column:
    """Non-empty pieces between runs of Unicode white space."""
    return F.filter(F.split(text, f"{WHITE_SPACE_CLASS}+", -1), lambda w: F.length(w) > 0)

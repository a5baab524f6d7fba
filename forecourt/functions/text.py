"""Text expressions: proper case, case folding, narrowing and audits.

All are built from native Spark SQL functions, so they stay inside
whole-stage code generation and never cross into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One-to-one letter case map used by proper_case: A-Z, U+00C0-U+00DE without
# U+00D7, then Š Œ Ž Ÿ; each pairs with the letter at the same place below.
UPPER_LETTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    + "".join(chr(c) for c in range(0xC0, 0xDF) if c != 0xD7)
    + "ŠŒŽŸ"
)
LOWER_LETTERS = (
    "abcdefghijklmnopqrstuvwxyz"
    + "".join(chr(c) for c in range(0xE0, 0xFF) if c != 0xF7)
    + "šœžÿ"
)

# A word start: a character that is neither an ASCII letter nor an
# apostrophe, followed by a lower-case ASCII letter. Regular expressions see a
# character above U+FFFF as two halves; the second half alone starts no word.
WORD_START = "[^A-Za-z'\\uDC00-\\uDFFF][a-z]"


def bind_text(value: str | None, limit: int = 50) -> str | None:
    """Bind a text argument to a parameter declared with ``limit`` characters.

    Keeps the first ``limit`` code points, as a declared-length parameter
    does; no character is replaced.
    """
    if value is None:
        return None
    return value[:limit]


def to_upper_mapped(c: Column) -> Column:
    return F.translate(c, LOWER_LETTERS, UPPER_LETTERS)


def to_lower_mapped(c: Column) -> Column:
    return F.translate(c, UPPER_LETTERS, LOWER_LETTERS)


def proper_case(c: Column | str) -> Column:
    """Proper-case text by the word-start rule.

    1. Lower-case the string and upper-case its first character.
    2. Wherever a-z follows a character that is neither an ASCII letter nor an
       apostrophe, upper-case both characters.

    So digits and punctuation start words ('blue-grey 2tone' becomes
    'Blue-Grey 2Tone') while an apostrophe does not ("o'brien" becomes
    "O'brien"). Case changes use the fixed letter map above only, so 'ß' is
    kept and 'crème' becomes 'CrÈMe'. NULL and '' give NULL.

    Word starts never overlap, so one pass suffices: the lowered string is
    split just before each word start, the first two characters of every piece
    that begins with one are upper-cased, and the pieces are joined again.
    """
    s = F.col(c) if isinstance(c, str) else c
    low = to_lower_mapped(s)
    pieces = F.split(low, f"(?={WORD_START})", -1)
    # Every piece after the first begins with a word start by construction;
    # only the first needs testing (the string itself may begin with one).
    fixed = F.transform(
        pieces,
        lambda p, i: F.when(
            (i > 0) | p.rlike(f"^{WORD_START}"),
            F.concat(to_upper_mapped(F.substring(p, 1, 2)), F.substring(p, 3, 2147483647)),
        ).otherwise(p),
    )
    joined = F.array_join(fixed, "")
    first_up = F.concat(to_upper_mapped(F.substring(joined, 1, 1)),
                        F.substring(joined, 2, 2147483647))
    return F.when(s.isNull() | (s == F.lit("")), F.lit(None).cast("string")).otherwise(first_up)


def proper_case_columns(df, columns: list[str]):
    """``df`` with each of ``columns`` replaced by its proper case; values are never cut."""
    return df.withColumns({c: proper_case(c) for c in columns})


def fold_lcase_rtrim(c: Column | str) -> Column:
    """Folded form for case- and trailing-space-insensitive comparison.

    Removes trailing U+0020 only and maps every letter to its Unicode lower
    case; leading spaces and accents still matter.
    """
    s = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(s))


def narrow(c: Column | str, limit: int = 50) -> Column:
    """The first ``limit`` characters, as a cast to a declared length does."""
    s = F.col(c) if isinstance(c, str) else c
    return F.substring(s, 1, limit)


def is_too_long(c: Column | str, limit: int) -> Column:
    s = F.col(c) if isinstance(c, str) else c
    return F.length(s) > F.lit(limit)


def has_non_ascii(c: Column | str) -> Column:
    """True when the text holds any code point above U+007F."""
    s = F.col(c) if isinstance(c, str) else c
    return s.rlike("[^\\x00-\\x7F]")


def like_to_regex(pattern: Column) -> Column:
    """Translate a LIKE pattern column into an anchored Java regex column.

    '%' matches any run of characters and '_' exactly one; no escape
    character exists, so every other character stands for itself.
    """
    quoted = F.replace(pattern, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    body = F.replace(F.replace(quoted, F.lit("%"), F.lit("\\E.*\\Q")), F.lit("_"), F.lit("\\E.\\Q"))
    return F.concat(F.lit("(?s)^\\Q"), body, F.lit("\\E\\z"))


def like_no_escape(c: Column | str, pattern: str | None) -> Column:
    """``c LIKE pattern`` with no escape character, for a literal pattern.

    Patterns without a backslash use Spark's LIKE, which Catalyst simplifies
    into pushable prefix, suffix and containment filters; others are matched
    through an equivalent regex.
    """
    s = F.col(c) if isinstance(c, str) else c
    if pattern is None:
        return F.lit(False)
    if "\\" not in pattern:
        return s.like(pattern)
    return s.rlike(_like_literal_regex(pattern))


def _like_literal_regex(pattern: str) -> str:
    out = ["(?s)^"]
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(re.escape(ch))
    out.append("\\z")
    return "".join(out)

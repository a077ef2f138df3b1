r"""Regular expression helpers for scraped text.

In all patterns in this library, ``\s`` matches any Unicode whitespace (including non-breaking
spaces), ``\d`` matches an ASCII digit, and ``.`` matches anything except a line feed.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, regexp_substr

Patterns = str | Iterable[str]


def to_spark_regex(patterns: Patterns, ignore_case: bool = False) -> str:
    """Combine patterns into one Spark regex. Earlier ones take precedence at the same position."""
    pattern = patterns if isinstance(patterns, str) else "|".join(patterns)
    pattern = re.sub(
        r"\\.",
        lambda escape: r"\p{IsWhite_Space}" if escape[0] == r"\s" else escape[0],
        pattern,
    )
    return ("(?diu)" if ignore_case else "(?d)") + pattern


def contains(text: Column, patterns: Patterns, ignore_case: bool = False) -> Column:
    """Check whether any pattern matches anywhere in the text."""
    return text.rlike(to_spark_regex(patterns, ignore_case))


def first_match(text: Column, patterns: Patterns, ignore_case: bool = False) -> Column:
    """Return the leftmost match of any pattern, or null."""
    return regexp_substr(text, lit(to_spark_regex(patterns, ignore_case)))


def replace_all(text: Column, patterns: Patterns, replacement: str = "") -> Column:
    """Replace every match with the literal string ``replacement``."""
    escaped = replacement.replace("\\", "\\\\").replace("$", r"\$")
    return regexp_replace(text, to_spark_regex(patterns), escaped)

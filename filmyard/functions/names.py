"""Normalize person names, company names and film titles for matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_replace,
    replace,
    transform,
    translate,
    trim,
)

from filmyard.functions.patterns import replace_all

FOOTNOTE_PATTERN = r"\[\d+\]"
BRACKETED_TEXT_PATTERN = r"\([^()]*\)|\[[^\[\]]*\]"

# Suffixes that can follow a comma in a name; any other word there is treated as a given name.
GENERATIONAL_SUFFIXES = ("jr", "sr", "ii", "iii", "iv")
# Company name suffixes: legal entity types and generic industry terms.
LEGAL_SUFFIXES = (
    "inc",
    "incorporated",
    "ltd",
    "limited",
    "llc",
    "plc",
    "corp",
    "corporation",
    "co",
    "gmbh",
    "sa",
)
GENERIC_COMPANY_WORDS = (
    "pictures",
    "films",
    "film",
    "studios",
    "studio",
    "productions",
    "production",
    "entertainment",
    "media",
    "company",
    "and sons",
)

# These letters have no Unicode decomposition, so they need an explicit mapping.
_STROKED_LETTERS = {"ø": "o", "đ": "d", "ł": "l", "ħ": "h", "ı": "i"}
_LIGATURES = {"ß": "ss", "æ": "ae", "œ": "oe"}


def _build_accent_map() -> dict[str, str]:
    """Map accented lowercase Latin letters to their ASCII base letters."""
    letters = (chr(code) for code in range(0xC0, 0x250))
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in letters}
    return {
        letter: base
        for letter, base in bases.items()
        if letter.islower() and base.isascii()
    } | _STROKED_LETTERS


_ACCENT_MAP = _build_accent_map()


def clean_credit_names(credits: Column) -> Column:
    """Return the distinct non-empty names in order, trimmed and without footnote markers."""
    names = transform(
        credits, lambda text: trim(regexp_replace(text, FOOTNOTE_PATTERN, ""))
    )
    return array_distinct(F.filter(names, lambda name: name != ""))


def strip_bracketed_text(text: Column) -> Column:
    """Remove bracketed text such as '(uncredited)' and collapse whitespace."""
    return trim(
        replace_all(replace_all(text, BRACKETED_TEXT_PATTERN, " "), r"\s+", " ")
    )


def normalize_text(text: Column) -> Column:
    """Lowercase the text and strip accents and punctuation."""
    normalized = translate(
        lower(text), "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values())
    )
    for ligature, letters in _LIGATURES.items():
        normalized = replace(normalized, lit(ligature), lit(letters))
    normalized = regexp_replace(normalized, r"[\p{InCombiningDiacriticalMarks}'’`]", "")
    return trim(regexp_replace(normalized, r"[^\p{L}\p{M}\p{N}]+", " "))


def person_key(name: Column) -> Column:
    """Build a normalized match key for a person's name, treating 'Doe, Jane' as 'Jane Doe'."""
    suffix_pattern = rf"(?:{'|'.join(GENERATIONAL_SUFFIXES)})\.?\z"
    surname_first_pattern = rf"(?i)\A([^, ]+), (?!{suffix_pattern})([^,]+)\z"
    return normalize_text(
        regexp_replace(strip_bracketed_text(name), surname_first_pattern, "$2 $1")
    )


def company_match_key(name: Column) -> Column:
    """Build a normalized match key for a company name, excluding legal suffixes."""
    normalized = normalize_text(
        replace(strip_bracketed_text(name), lit("&"), lit(" and "))
    )
    return regexp_replace(
        normalized, rf"(?: (?:{'|'.join(LEGAL_SUFFIXES)})){{1,3}}\z", ""
    )


def strip_generic_company_words(key: Column) -> Column:
    """Strip trailing generic words, which credits often omit, from a ``company_match_key``."""
    return regexp_replace(
        key, rf"(?: (?:{'|'.join(GENERIC_COMPANY_WORDS)})){{1,3}}\z", ""
    )


def normalize_title(title: Column) -> Column:
    """Lowercase and trim a title, removing one trailing parenthetical such as '(1983 film)'."""
    return trim(regexp_replace(trim(lower(title)), r"\([^()]*\)\z", ""))

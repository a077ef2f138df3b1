"""Parse dollar amounts from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from filmyard.functions.patterns import contains, first_match

# Supported amount formats: '$21.5 million' and '$21,500,000'.
AMOUNT_PATTERNS = {
    "scaled": r"\$\s*\d+\.?\d*\s*[mb]illi?on",
    "grouped": r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)",
}
# The part of a range before its upper bound, e.g. '$10–' in '$10–12 million'.
RANGE_START_PATTERN = r"\$.*[-—–](?![a-z])"
# A citation marker such as '[3]', including trailing whitespace.
CITATION_PATTERN = r"\[\d+\]\s*"
# A currency symbol with an optional uppercase prefix, e.g. 'HK$'.
CURRENCY_PATTERN = r"[A-Z]*[$£€¥₹]"


def dollar_value(amount: Column) -> Column:
    """Parse text that matches one of ``AMOUNT_PATTERNS``; null if it contains multiple dots."""
    number = regexp_replace(amount, r"[^\d.]", "").try_cast("double")
    scale = (
        when(amount.rlike("[mM]"), 1e6).when(amount.rlike("[bB]"), 1e9).otherwise(1.0)
    )
    return number * scale


def extract_currency(text: Column) -> Column:
    """Extract the first currency symbol, such as '$', 'HK$' or '£', or null if there is none."""
    return first_match(text, CURRENCY_PATTERN)


def amount_pitfall(text: Column, value: Column) -> Column:
    """Return a reason code if ``value`` was probably misparsed from the text, otherwise null.

    The codes are 'lost_to_dash' (e.g. '$5 million (1990–1991)'), 'dot_for_thousands'
    (e.g. '$1.234') and 'foreign_dollars' (e.g. 'HK$3 million').
    """
    has_dash_after_amount = contains(
        text, r"\$\s*\d[\d.]*(?:\s*[mb]illi?on|,\d{3}).*[-—–]"
    )
    has_dot_separator = contains(text, r"\$\s*\d{1,3}\.\d{3}")
    currency = extract_currency(text)
    is_non_us_dollar = currency.endswith("$") & ~currency.isin("$", "US$", "USD$")
    return (
        when(value.isNull() & has_dash_after_amount, "lost_to_dash")
        .when(
            (value.isNull() | (value < 1000)) & has_dot_separator, "dot_for_thousands"
        )
        .when(value.isNotNull() & is_non_us_dollar, "foreign_dollars")
    )

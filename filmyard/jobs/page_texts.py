"""Jobs that parse the free-text fields of wiki pages and report gaps in pattern coverage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit, min_by, when

from filmyard.functions import dates, durations, json_values, money
from filmyard.functions.patterns import contains, replace_all
from filmyard.operators import normalize, profile
from filmyard.operators.columns import compute_once, derive_columns, stack
from filmyard.operators.filters import filter_not_null, find_non_strings, find_unmatched
from filmyard.operators.records import (
    RECORD_COLUMN,
    extract_field_texts,
    explode_record_entries,
)
from filmyard.plans import page_keys, pages
from filmyard.plans.page_keys import AMOUNT_KEYS
from filmyard.sources.tables import DataFolder

RUNNING_TIME_KEY = "Running time"
# Patterns for a running time in minutes, from strictest to most permissive.
MINUTE_PATTERNS = {
    "exact_minutes": r"\A\d*\s*minutes\z",
    "leading_minutes": r"\A\d*\s*m",
    "any_minutes": r"\d*\s*m",
}


def find_non_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-string amount, date and running time values, and flatten those that are lists.

    Returns one row per page and non-string field. ``flat_text`` is the input to the parsers, or
    null if the value yields no text.
    """
    all_pages = DataFolder(spark, data_dir).pages
    entries = explode_record_entries(
        all_pages, page_keys.PARSED_FIELDS.values(), keep=["rec_no"]
    )
    value = col("value")
    return find_non_strings(entries, "value").select(
        "rec_no",
        "field",
        json_values.get_value_kind(value).alias("kind"),
        array_size(value.try_cast("array<variant>")).alias("n_elements"),
        json_values.flatten_to_text(value).alias("flat_text"),
    )


def parse_money_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's box office and budget text into dollar amounts.

    A range resolves to its last bound. Text with no amount after a '$' yields null.
    """
    texts = pages.with_source_texts(
        DataFolder(spark, data_dir).pages, ["box_office", "budget"]
    )
    return pages.parse_amounts(texts).select("rec_no", "box_office", "budget")


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's release date text, returning the date, matched substring and format.

    ``form`` is 1 for 'July 11, 1990', 2 for '1990-07-11', 3 for 'July 1990' and 4 for '1990'. A
    missing month or day defaults to 1.
    """
    texts = pages.with_source_texts(DataFolder(spark, data_dir).pages, ["release_date"])
    matches = normalize.extract_first_match(
        texts, "release_date", dates.DATE_PATTERNS.values(), into="matched"
    )
    rules = {
        "form": ("matched", dates.date_form),
        "release_date": ("matched", dates.date_value),
    }
    return derive_columns(matches, rules).select(
        "rec_no", "matched", "form", "release_date"
    )


def parse_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's running time text into minutes.

    Text with no recognisable duration yields 0, and missing text yields null.
    """
    texts = pages.with_source_texts(DataFolder(spark, data_dir).pages, ["running_time"])
    texts = texts.select("rec_no", col("running_time").alias("time_text"))
    return normalize.normalize_duration(texts, "time_text", into="running_time")


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the amount and running time texts that each candidate pattern matches.

    Returns one row per field and pattern. Patterns are applied to the raw scraped text.
    """
    patterns = {
        **dict.fromkeys(AMOUNT_KEYS, money.AMOUNT_PATTERNS),
        RUNNING_TIME_KEY: MINUTE_PATTERNS,
    }
    field_columns = (col(RECORD_COLUMN)[key].alias(key) for key in patterns)
    texts = normalize.flatten_lists(
        DataFolder(spark, data_dir).pages.select(*field_columns), patterns
    )
    return profile.pattern_coverage(texts, patterns)


def unmatched_field_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the amount and running time texts that match no pattern, with their frequencies.

    Returns one row per field and distinct text. Frequent texts show where to extend the patterns.
    """
    texts = extract_field_texts(
        DataFolder(spark, data_dir).pages, [*AMOUNT_KEYS, RUNNING_TIME_KEY], ["rec_no"]
    )
    texts = normalize.collapse_ranges(
        texts.withColumn("amount", col("text")), ["amount"]
    )
    is_duration = contains(
        col("text"), MINUTE_PATTERNS["leading_minutes"], ignore_case=True
    )
    is_amount = contains(
        col("amount"), money.AMOUNT_PATTERNS.values(), ignore_case=True
    )
    return (
        texts.filter(
            ~when(col("field") == RUNNING_TIME_KEY, is_duration).otherwise(is_amount)
        )
        .groupBy("field", col("text").alias("raw_text"))
        .agg(count("*").alias("n_records"), F.min("rec_no").alias("first_rec_no"))
    )


def misread_field_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the amounts and running times affected by known limitations of the parsing rules.

    Returns one row per page and affected column, with the raw text, the parsed ``value`` and the
    type of parsing error in ``pitfall``. These values need a manual fix or a more precise rule.
    """
    pitfall_checks = {
        "box_office": money.amount_pitfall,
        "budget": money.amount_pitfall,
        "running_time": durations.duration_pitfall,
    }
    texts = pages.with_source_texts(
        DataFolder(spark, data_dir).pages, list(pitfall_checks)
    )
    parsed = (
        texts.withColumns({f"raw_{name}": col(name) for name in pitfall_checks})
        .transform(pages.parse_amounts)
        .transform(normalize.normalize_duration, "running_time", into="running_time")
    )

    def build_audit_columns(name: str) -> dict[str, Column]:
        text, value = col(f"raw_{name}"), col(name)
        return {
            "raw_text": text,
            "value": value,
            "pitfall": pitfall_checks[name](text, value),
        }

    audit_columns = stack(
        "column_name", {name: build_audit_columns(name) for name in pitfall_checks}
    )
    return filter_not_null(parsed.select("rec_no", audit_columns), "pitfall")


def coarse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count release date texts that match no full date format by shape, to find formats to add.

    ``shape`` is the text with each digit masked as '9' and each month name as 'Month'.
    """
    texts = pages.with_source_texts(DataFolder(spark, data_dir).pages, ["release_date"])
    texts = compute_once(texts, "text", col("release_date"))
    full_date_patterns = [
        dates.DATE_PATTERNS[date_format]
        for date_format in (dates.MONTH_DAY_YEAR, dates.YEAR_MONTH_DAY)
    ]
    shape = replace_all(
        replace_all(col("text"), dates.MONTH_PATTERN, "Month"), r"\d", "9"
    )
    return (
        find_unmatched(texts, "text", full_date_patterns, ignore_case=False)
        .groupBy(shape.alias("shape"))
        .agg(
            count("*").alias("n_records"), min_by("text", "rec_no").alias("first_text")
        )
    )


def currency_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the currency distribution per delivery, to catch foreign amounts parsed as dollars.

    Returns one row per delivery, field and ``currency``, which is the first currency symbol in the
    text or 'none'.
    """
    text = col("text")
    texts = extract_field_texts(
        DataFolder(spark, data_dir).pages, AMOUNT_KEYS, ["delivery"]
    )
    is_budget = col("field") == page_keys.PARSED_FIELDS["budget"]
    amount_columns = {
        "budget": when(is_budget, text),
        "box_office": when(~is_budget, text),
    }
    currency = coalesce(money.extract_currency(text), lit("none"))
    counts = (
        pages.parse_amounts(texts.withColumns(amount_columns))
        .groupBy("delivery", "field", currency.alias("currency"))
        .agg(
            count("*").alias("n_texts"),
            count(coalesce(*amount_columns)).alias("n_parsed"),
        )
    )
    total_texts = F.sum("n_texts").over(Window.partitionBy("delivery", "field"))
    return counts.withColumn("share", col("n_texts") / total_texts)

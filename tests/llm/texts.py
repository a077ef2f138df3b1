"""Test data and helpers for the corpus tests. All texts, including garbled ones, are synthetic."""

import random

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from filmyard.llm.merges import read_tokenizer
from filmyard.workspace import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "one",
    "It's   THEY'RE we'll I'd'\n\n\n  o'clock ''s 'r 'rx !'s 12345 ½ ²",
    "before<|endoftext|>after <|endoftext|> <|startoftext|><|endoftext|̸ <|endoftext|≯",
    "ΟΔΟΣ İstanbul ẞ é Å 日本語のテキスト 한국어 👩‍👩‍👧 \U0001e4d0 \U00010d50a \U000323b0b",
    "a  b  c　\nd\x85 e\x1c f\x00 g﻿ h� × ÷, é, ª! µ.",
    "a" * 1500
    + " " * 700
    + "=" * 900
    + "'" * 600
    + "s"
    + "7" * 500
    + "\n" * 400
    + "語" * 600,
]

_FRAGMENTS = [
    *"aeinst AZ09.,'!<|>\n\t\r  éßİΣ語😀́",
    *(
        "'s",
        "'re",
        "'ll",
        "the",
        "tion",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
    ),
]
edge_case_text_strategy = st.lists(
    st.sampled_from(_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


def load_reference_tokenizer(name):
    """Load a tokenizer file with the ``tokenizers`` library."""
    return Tokenizer.from_str(read_tokenizer(name))


def random_words(seed, count):
    """Generate ``count`` random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(count)
    ]


def random_line(seed, count):
    """Generate a line of ``count`` space-separated random words."""
    return " ".join(random_words(seed, count))


def make_documents(spark, rows, extra_schema=""):
    """Create a documents DataFrame from row tuples or from plain texts, which get IDs from 0."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return create_small_df(spark, rows, f"doc_id long, text string{extra_schema}")


def with_conflicting_columns(df, *names):
    """Append literal columns with the given names, plus two whose names require quoting."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*names, "a.b", "`c d"))
    )


def load_sample_texts(sample_dir):
    """Load the sample texts, keyed by document ID."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

"""List cells of the catalogue, such as ``[{'id': 301, 'name': 'Drama'}]``.

They look like JSON but are not, and a torn record may end in the middle of one. Entries are
therefore found by pattern, so the intact part of a damaged cell still counts.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
)

_NAME_PATTERN = r"""(?s)'name': (['"])(.*?)\1"""
_ID_PATTERN = r"'id': (\d+)"
_ENTRY_PATTERN = r"""\{(?:'[^']*+'|"[^"]*+"|[^{}'"]++)*+\}"""


def extract_entry_names(cell: Column) -> Column:
    """Extract the names from a list cell, in order. Null input returns null."""
    return regexp_extract_all(cell, lit(_NAME_PATTERN), 2)


def extract_first_entry_name(cell: Column) -> Column:
    """Extract the first name from a list cell, or null if there is none."""
    return get(extract_entry_names(cell), 0)


def extract_entries_with_ids(cell: Column) -> Column:
    """Extract the entries that have both an ``id`` and a ``name`` as an array of structs."""

    def parse_entry(entry: Column) -> Column:
        entry_id = regexp_extract(entry, _ID_PATTERN, 1).try_cast("bigint")
        return struct(
            entry_id.alias("id"), extract_first_entry_name(entry).alias("name")
        )

    entries = transform(regexp_extract_all(cell, lit(_ENTRY_PATTERN), 0), parse_entry)
    return F.filter(
        entries, lambda entry: entry["id"].isNotNull() & entry["name"].isNotNull()
    )

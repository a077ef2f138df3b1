"""CSV exports to a fixed path."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from filmyard.operators.columns import column, is_nested
from filmyard.storage import Storage

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str) -> str:
    """Write CSV files with headers, replacing any previous export, and return the directory.

    The directory holds exactly one export, and a failed run leaves the previous one intact. The
    replaced export is kept in a sibling ``_superseded`` directory. Nested values are serialized as JSON.
    """
    nested_cols = [field.name for field in df.schema if is_nested(field.dataType)]
    serialized_df = df.withColumns(
        {name: to_json(column(name)) for name in nested_cols}
    )
    with Storage(df.sparkSession).replacing(output_dir) as staging_path:
        serialized_df.write.options(**_CSV_OPTIONS).csv(staging_path)
    return output_dir

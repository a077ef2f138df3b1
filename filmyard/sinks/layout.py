"""Store a file-based table's schema alongside its data so that the table can be empty."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from filmyard.operators.columns import column
from filmyard.sinks.target import SchemaMismatchError
from filmyard.storage import Storage


class StoredSchema:
    """A table's persisted schema, immutable once written."""

    def __init__(self, storage: Storage, table_path: str):
        self._storage = storage
        self._table_path = table_path
        self._file = f"{table_path}/_schema.json"

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._storage.exists(self._file)

    def create(self, schema: StructType) -> None:
        """Create the table by writing its schema. The directory must be empty or not exist."""
        if self._storage.names(self._table_path):
            raise FileExistsError(f"{self._table_path} already holds other files")
        self._storage.write_text(self._file, schema.json())

    def schema(self) -> StructType:
        """Read the table's schema."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self._table_path}")
        return StructType.fromJson(json.loads(self._storage.read_text(self._file)))

    def admit(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` and align its columns to the table's schema, which the first call defines."""
        if not self.exists():
            self.create(df.schema)
            return df
        stored_types = {field.name: field.dataType for field in self.schema()}
        incoming_types = dict(df.dtypes)
        unknown_cols = [name for name in incoming_types if name not in stored_types]
        mismatched_cols = [
            name
            for name, data_type in stored_types.items()
            if name in incoming_types
            and incoming_types[name] != data_type.simpleString()
        ]
        if unknown_cols or mismatched_cols:
            raise SchemaMismatchError(unknown_cols, mismatched_cols)
        if list(incoming_types) == list(stored_types):
            return df
        return df.select(
            *(
                (
                    column(name)
                    if name in incoming_types
                    else lit(None).cast(data_type).alias(name)
                )
                for name, data_type in stored_types.items()
            )
        )

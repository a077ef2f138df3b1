"""An append-only Parquet table with one partition per load."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from filmyard.sinks.layout import StoredSchema
from filmyard.sinks.target import TargetTable, validate_load_id
from filmyard.storage import COMMIT_MARKER, SUPERSEDED_NAME, Storage

LOAD_COLUMN = "stored_by"

_REPLACEMENTS_DIR = "_replacements"


class ParquetTable(TargetTable):
    """A plain partitioned Parquet table, ``<path>/stored_by=<load id>/``, that any tool can read.

    Each load is written to a hidden staging directory, renamed into place, and then given a commit
    marker. Only committed loads are read or count as complete, so a failure never exposes a partial
    load, even on file systems that implement rename as a copy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._storage = Storage(spark)
        self._layout = StoredSchema(self._storage, self.path)

    def _load_folder(self, load_id: str) -> str:
        return f"{self.path}/{LOAD_COLUMN}={validate_load_id(load_id)}"

    def create(self, schema: StructType) -> None:
        """Create an empty table to set its schema before the first load."""
        self._layout.create(schema)

    def exists(self) -> bool:
        return self._layout.exists()

    def holds(self, load_id: str) -> bool:
        superseded_glob = f"{SUPERSEDED_NAME}/{LOAD_COLUMN}={validate_load_id(load_id)}/*/{COMMIT_MARKER}"
        is_committed = self._storage.is_committed(self._load_folder(load_id))
        return is_committed or self._storage.matches(self.path, superseded_glob)

    def store(self, df: DataFrame, load_id: str) -> int:
        observation = Observation()
        df = self._layout.admit(df).observe(observation, count("*").alias("rows"))
        with self._storage.committing(self._load_folder(load_id)) as staging_path:
            df.write.parquet(staging_path)
        return observation.get["rows"]

    def replace_loads(
        self, replaced_ids: Sequence[str], df: DataFrame, load_id: str
    ) -> None:
        """Write ``df`` as a load that supersedes ``replaced_ids``, which still count as committed.

        A manifest of the replaced loads is written first, so committing the new load atomically
        invalidates the old ones.
        """
        manifest_path = f"{self.path}/{_REPLACEMENTS_DIR}/{validate_load_id(load_id)}"
        self._storage.write_text(manifest_path, json.dumps(list(replaced_ids)))
        self.store(df, load_id)
        for load_dir in map(self._load_folder, self._replaced_loads()):
            if self._storage.exists(load_dir):
                self._storage.set_aside(load_dir)

    def _replaced_loads(self) -> set[str]:
        manifest_dir = f"{self.path}/{_REPLACEMENTS_DIR}"
        committed_ids = filter(self.holds, self._storage.names(manifest_dir))
        manifests = (
            json.loads(self._storage.read_text(f"{manifest_dir}/{name}"))
            for name in committed_ids
        )
        return set().union(*manifests)

    def read_with_loads(self) -> DataFrame:
        """Return all committed rows, with their load ID in the ``stored_by`` column."""
        schema = self._layout.schema().add(LOAD_COLUMN, "string")
        df = self._spark.read.schema(schema).parquet(self.path)
        excluded_ids = self._replaced_loads()
        for name in self._storage.names(self.path):
            if not self._storage.is_committed(f"{self.path}/{name}"):
                excluded_ids.add(name.removeprefix(f"{LOAD_COLUMN}="))
        return df.filter(~col(LOAD_COLUMN).isin(excluded_ids)) if excluded_ids else df

    def read(self) -> DataFrame:
        return self.read_with_loads().drop(LOAD_COLUMN)

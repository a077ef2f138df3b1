"""Base class and helpers for tables that are loaded by appending."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame


class SchemaMismatchError(ValueError):
    """Raised when the incoming schema is incompatible with an existing table."""

    def __init__(self, missing: Iterable[str], mistyped: Iterable[str] = ()):
        self.missing = sorted(missing)
        self.mistyped = sorted(mistyped)
        mismatches = {
            "lacks the columns": self.missing,
            "has other types for": self.mistyped,
        }
        reasons = (
            f"{label} {columns}" for label, columns in mismatches.items() if columns
        )
        super().__init__("the target " + " and ".join(reasons))


class TargetTable(ABC):
    """A target table that supports a single writer at a time."""

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table has been created."""

    @abstractmethod
    def holds(self, load_id: str) -> bool:
        """Return whether the load is committed. Its ID is recorded atomically with its rows."""

    @abstractmethod
    def store(self, df: DataFrame, load_id: str) -> int:
        """Append ``df`` atomically, creating the table if needed, and return the row count.

        Raises ``SchemaMismatchError`` if the schema is incompatible. Table columns missing from
        ``df`` are left null.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows in the table."""

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self.read().count() if self.exists() else 0


def new_load_id() -> str:
    """Generate a unique load ID."""
    return f"run-{uuid4().hex}"


def validate_load_id(load_id: str) -> str:
    """Return ``load_id``, raising ``ValueError`` if it is not safe to use in a path."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,127}", load_id):
        raise ValueError(
            f"a load id has only letters, digits, '_', '.' and '-': {load_id!r}"
        )
    return load_id


def append_table(df: DataFrame, target: TargetTable, load_id: str | None = None) -> int:
    """Append ``df`` to ``target`` and return the number of rows written.

    Passing ``load_id`` makes the append idempotent. Without it, every call appends.
    """
    load_id = validate_load_id(load_id or new_load_id())
    return 0 if target.holds(load_id) else target.store(df, load_id)

"""What the jobs compute, stated a second time in DuckDB's SQL so that tests can compare the two.

The statements lie in an ``sql`` folder beside the code, each named for its result. A line
``-- uses: a, b`` names other statements that it reads as tables.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """The names of all statements."""
    return list(_SQL_FILES)


def _read(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _collect_dependencies(statement: str, found: dict[str, str]) -> dict[str, str]:
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            if name not in found:
                text = _read(name)
                _collect_dependencies(text, found)
                found[name] = text
    return found


def resolve_dependencies(statement: str) -> str:
    """The statement with everything that it uses put before it."""
    uses = _collect_dependencies(statement, {})
    if not uses:
        return statement
    tables = ",\n".join(f"{name} AS (\n{text})" for name, text in uses.items())
    return f"WITH {tables}\nSELECT * FROM (\n{statement})"


def load_sql(name: str) -> str:
    """A statement that runs on the tables ``wiki_records``, ``film_catalogue`` and ``ratings``."""
    return resolve_dependencies(_read(name))

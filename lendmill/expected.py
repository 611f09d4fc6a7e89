"""Reference implementations of the queries in plain DuckDB SQL, used as documentation and by the tests.

Each statement is stored in `<package>/sql/<name>.sql`, next to the code it describes, and reads the extracts
as views named after their tables. A `$name` placeholder expands to the named statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent


class SqlRegistry:
    """SQL statements from the packages in `folders`, keyed by name."""

    def __init__(self, *folders: Path) -> None:
        self._files = {
            path.stem: path for folder in folders for path in folder.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def __getitem__(self, name: str) -> str:
        sql = self._files[name].read_text(encoding="utf-8")
        return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{self[match[1]]})", sql)


expected_sql = SqlRegistry(PACKAGE_FOLDER)

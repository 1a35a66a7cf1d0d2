"""Reference SQL for the jobs and reports, used to verify their results on small datasets with DuckDB.

Each query is stored in a ``sql`` folder next to the code it describes. The queries test every position against every
area, with no grid index or other optimization, and reference shared definitions such as ``sightings`` by name.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


class Definitions:
    """A registry of the SQL definitions in this package and any additional folders."""

    def __init__(self, *folders: Path):
        self._files = {
            file.stem: file
            for folder in (_PACKAGE_DIR, *folders)
            for file in folder.glob("**/sql/*.sql")
        }

    @property
    def names(self) -> set[str]:
        return set(self._files)

    def text(self, name: str) -> str:
        return self._files[name].read_text(encoding="utf-8")

    def needs(self, name: str) -> list[str]:
        """Return a query's transitive dependencies in topological order."""
        direct_deps = [
            table
            for table in re.findall(r"(?:FROM|JOIN) (\w+)", self.text(name))
            if table in self._files
        ]
        return list(
            dict.fromkeys(
                dep for table in direct_deps for dep in (*self.needs(table), table)
            )
        )

    def standalone(self, name: str) -> str:
        """Return a query with its dependencies included as CTEs, so it requires only the input tables."""
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{self.text(cte)})"
            for cte in (*self.needs(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

"""Reference SQL implementations that the tests use to verify query results.

Each package stores its statements in a ``sql`` directory, one file per result, in the DuckDB
dialect. A statement may reference the input tables and any other statement by name. The statements
favor obvious correctness over performance.
"""

import re
from collections.abc import Iterable
from graphlib import TopologicalSorter
from pathlib import Path

LIBRARY_ROOT = Path(__file__).parent


class SqlSpecs:
    """Registry of statements loaded from the ``sql`` directory of each package under ``roots``."""

    def __init__(self, roots: Iterable[Path] = (LIBRARY_ROOT,)):
        self.statements = {
            path.stem: path.read_text(encoding="utf-8")
            for root in roots
            for path in sorted(root.glob("*/sql/*.sql"))
        }

    def standalone(self, name: str) -> str:
        """Build one query for ``name`` over the input tables, with its dependencies as CTEs."""
        dependencies, unvisited = {}, [name]
        while unvisited:
            current = unvisited.pop()
            dependencies[current] = self._reads(current)
            unvisited.extend(
                dep for dep in dependencies[current] if dep not in dependencies
            )
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{self.statements[cte_name]})"
            for cte_name in TopologicalSorter(dependencies).static_order()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _reads(self, name: str) -> list[str]:
        tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self.statements[name])
        return sorted(self.statements.keys() & tables)

"""SQL (DuckDB dialect) that states what a job returns, for cross-checking.

Each ``<job>.sql`` file sits beside the module that implements the job and reads
the landed tables as views under their own names, with ``as_of`` at its default.
"""

from __future__ import annotations

from importlib import resources


def all_check_sql() -> dict[str, str]:
    root = resources.files("dropwatch")
    out: dict[str, str] = {}
    stack = [root]
    while stack:
        node = stack.pop()
        for child in node.iterdir():
            if child.is_dir() and not child.name.startswith(("_", ".")):
                stack.append(child)
            elif child.name.endswith(".sql"):
                out[child.name[:-4]] = child.read_text(encoding="utf-8")
    return dict(sorted(out.items()))


def check_sql(name: str) -> str:
    return all_check_sql()[name]

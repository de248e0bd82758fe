"""Reference SQL for the jobs whose results SQL can state, kept as ``.sql`` files beside their code.

Each file is plain SQL over the raw tables registered as views under their
own names; tests run it in an embedded SQL engine and compare.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` found anywhere in the package."""
    hits = sorted(_ROOT.rglob(f"{name}.sql"))
    if not hits:
        raise KeyError(name)
    return hits[0].read_text()

"""Reference SQL (DuckDB dialect) stating what some queries return, used by the tests.

A file may name another with ``{{name}}``; the named file's text is put in its place.
"""

from __future__ import annotations

import re
from importlib import resources


def sql_text(name: str) -> str:
    """The text of ``<name>.sql`` in this folder, with ``{{other}}`` parts filled in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: sql_text(m.group(1)), text)

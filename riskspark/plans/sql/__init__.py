"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``{name}.sql`` file is an independent, brute-force statement of the job
``name`` over the input tables registered as views under their own names. Where one
builds on another, ``{{other}}`` stands for the text of ``other.sql``.
Tests run it in DuckDB and compare it with the Spark job's rows.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    texts = {x.name[:-4]: x.read_text(encoding="utf-8") for x in resources.files(__name__).iterdir() if x.name.endswith(".sql")}

    def whole(name: str) -> str:
        return re.sub(r"\{\{(\w+)\}\}", lambda part: whole(part[1]).strip(), texts[name])

    return {name: whole(name) for name in sorted(texts)}

"""DuckDB statements of what some jobs return, used to test them.

Each file is named for what it computes and reads the source tables as views
named after them. The tests run these statements and compare with the jobs.
"""

from __future__ import annotations

import re
from importlib import resources


def statement(name: str) -> str:
    """The text of ``<name>.sql`` in this package.

    ``{{other}}`` inside a statement stands for the text of ``other.sql``.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for other in re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{%s}}" % other, statement(other))
    return text

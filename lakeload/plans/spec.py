"""Load specs: what to load, how, and on which keys."""

from __future__ import annotations

from dataclasses import dataclass, field

from lakeload.functions.audit import STRATEGY_NAMES


@dataclass(frozen=True)
class LoadSpec:
    """One checked manifest entry.

    ``strategy`` is 'scd2', 'upsert' or 'insert_only'; ``target`` is the silver
    table, default ``silver.<bronze_table>``; ``business`` optionally restricts the
    columns taken from the batch (the rest, such as a batch date, are dropped).
    """

    bronze_table: str
    strategy: str
    keys: tuple[str, ...]
    read_path: str = ""
    file_type: str = "csv"
    target: str | None = None
    business: tuple[str, ...] | None = None
    sheet_names: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self) -> None:
        if self.strategy in STRATEGY_NAMES:
            object.__setattr__(self, "strategy", STRATEGY_NAMES[self.strategy])
        if self.strategy not in ("scd2", "upsert", "insert_only"):
            raise ValueError(f"unknown load strategy {self.strategy!r}")
        keys = tuple(k.strip() for k in self.keys)
        if not keys or any(not k for k in keys):
            raise ValueError(f"spec {self.bronze_table!r} needs at least one non-empty key")
        object.__setattr__(self, "keys", keys)

    @property
    def silver_name(self) -> str:
        return self.target or f"silver.{self.bronze_table}"

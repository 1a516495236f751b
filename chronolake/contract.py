"""Data contracts: each entity's required fields and the rules that parse raw strings into typed values."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronolake.functions.parsing import non_empty

# Source batch IDs become part of a path, so they are restricted to path-safe characters.
SAFE_BATCH_ID = "[A-Za-z0-9_-]+"


@dataclass(frozen=True)
class Field:
    """A required source field. ``rule`` parses its trimmed string and returns null if it is invalid."""

    name: str
    type: str = "string"
    rule: Callable[[Column], Column] = non_empty
    nullable: bool = False


@dataclass(frozen=True)
class DerivedField:
    """A column computed from cleaned fields. A null result from valid inputs makes the row invalid."""

    name: str
    type: str
    inputs: tuple[str, ...]
    compute: Callable[..., Column]


@dataclass(frozen=True)
class Contract:
    """The data contract for an entity with a single business key, versioned by ``updated_at``."""

    name: str
    key: str
    fields: tuple[Field, ...]
    derived: tuple[DerivedField, ...] = ()

    def __post_init__(self) -> None:
        if not {self.key, "updated_at"} <= set(self.field_names):
            raise ValueError(
                f"{self.name} must list {self.key} and updated_at among its fields"
            )

    @property
    def field_names(self) -> list[str]:
        """The names of the source fields."""
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        """The columns of a cleaned row."""
        return [column.name for column in (*self.fields, *self.derived)]

    @property
    def attributes(self) -> list[str]:
        """All columns except the business key and ``updated_at``."""
        return [name for name in self.columns if name not in (self.key, "updated_at")]

    @property
    def derivations(self) -> dict[str, Column]:
        """The derived columns, as expressions over the cleaned fields."""
        return {
            column.name: column.compute(*map(F.col, column.inputs))
            for column in self.derived
        }

    @property
    def text_schema(self) -> str:
        """The all-string schema for raw records, so a malformed value invalidates one row without failing the read."""
        return ", ".join(f"{name} string" for name in self.field_names)

    def schema(self, columns: Iterable[str] | None = None) -> str:
        """Return the DDL schema of the given cleaned columns, or of all columns by default."""
        types = {column.name: column.type for column in (*self.fields, *self.derived)}
        return ", ".join(f"{name} {types[name]}" for name in columns or self.columns)

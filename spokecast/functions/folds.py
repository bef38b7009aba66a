"""Deterministic cross-validation fold assignment by row id."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring


def seeded_digest(row_id: Column, seed: int, purpose: object) -> Column:
    """Return the hex MD5 of ``<seed>:<purpose>:<row id>``.

    The digest serves as a pseudorandom value that is reproducible in any engine.
    """
    return md5(concat(lit(f"{seed}:{purpose}:"), row_id.cast("string")))


@dataclass(frozen=True)
class Folds:
    """A split into ``count`` unstratified folds of approximately equal size.

    Assignment needs no shuffle and is stable across repartitioning and task retries. Each
    ``repeat`` value gives an independent split of the same rows.
    """

    count: int
    seed: int = 42
    repeat: int = 0

    def __post_init__(self) -> None:
        if self.count < 2:
            raise ValueError(
                f"cross-validation needs at least 2 folds, not {self.count}"
            )

    def of(self, row_id: Column) -> Column:
        """Return the 0-based index of the fold in which this row is held out."""
        hex_prefix = substring(seeded_digest(row_id, self.seed, self.repeat), 1, 8)
        return (conv(hex_prefix, 16, 10).cast("long") % self.count).cast("int")

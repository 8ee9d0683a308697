"""Column builders for one-hot vectors over a fixed label vocabulary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewline.functions.common import as_column


def label_slot(label: Column | str, slots: dict[str, int]) -> Column:
    """Slot of a label in the vocabulary (exact, case-sensitive match); null if absent."""
    vocabulary = F.create_map(*[F.lit(x) for kv in slots.items() for x in kv])
    return F.try_element_at(vocabulary, as_column(label))


def one_hot(label: Column | str, slots: dict[str, int]) -> Column:
    """``array<int>`` with 1 at the label's slot and 0 elsewhere; null outside the vocabulary."""
    width = max(slots.values()) + 1
    slot = label_slot(label, slots)
    return F.when(
        slot.isNotNull(), F.array(*[(slot == F.lit(k)).cast("int") for k in range(width)])
    )


def vector_text(vector: Column | str) -> Column:
    """Text form of an integer vector, e.g. ``[0, 1, 0, 0]``."""
    return as_column(vector).cast("string")

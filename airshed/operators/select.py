"""Selection by equality criteria."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_rows(df: DataFrame, criteria: Mapping[str, Any] | None = None) -> DataFrame:
    """Rows meeting every ``column == value``; a ``None`` value means the column is null.

    Empty criteria keep every row. Text compares exactly, with case.
    """
    cond = F.lit(True)
    for name, value in (criteria or {}).items():
        cond = cond & (F.col(name).isNull() if value is None else F.col(name) == F.lit(value))
    return df.where(cond)

"""Map codes, free text and ages to category labels."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

# Upper bound of each age band. Bounds are inclusive, so 25 maps to '<25' and 35 maps to '25-34'.
AGE_BANDS = {"<25": 25, "25-34": 35, "35-44": 45, "45-54": 55, "55+": 100}


def recode(
    column: Column, labels: Mapping[int, str], default: str | None = None
) -> Column:
    """Map codes to labels, using ``default`` for null and unknown codes."""
    matches = (when(column == code, label) for code, label in labels.items())
    return coalesce(*matches, lit(default))


def relabel(text: Column, to_replace: Collection[str], label: str) -> Column:
    """Replace nulls and exact matches of the values in ``to_replace`` with ``label``."""
    return when(text.isNull() | text.isin(*to_replace), label).otherwise(text)


def age_band(age: Column) -> Column:
    """Return the age band, or null for ages outside (0, 100]."""
    return when(
        age > 0,
        coalesce(*(when(age <= max_age, band) for band, max_age in AGE_BANDS.items())),
    )


def joint_group(
    attributes: Sequence[str], separator: str = "_", null_label: str = "nan"
) -> Column:
    """One label for a combination of attributes, such as 'Female_25-34'. Never null."""
    if len(attributes) < 2:
        raise ValueError("a joint group needs at least two attributes")
    return concat_ws(
        separator,
        *(coalesce(col(name).cast("string"), lit(null_label)) for name in attributes),
    )

"""Column expressions for user demographics."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive upper bound of each age band, in report order. The labels overlap; the ranges do not.
AGE_BANDS = {"0-18": 18, "18-35": 35, "35-50": 50, "50+": None}

UNKNOWN = "unknown"

_ZIP_CODE_PATTERN = r"\A[0-9]{5}(-[0-9]{4})?\z"


def age_band(age: Column, bands: Mapping[str, int | None] = AGE_BANDS) -> Column:
    """Return the label of the first band whose upper bound covers `age`, or null for a null age."""
    return F.coalesce(
        *(
            F.when(age.isNotNull() if max_age is None else age <= max_age, label)
            for label, max_age in bands.items()
        )
    )


def gender_code(gender: Column) -> Column:
    """Normalize to `M` or `F` (exact match, ignoring case), else `other`. Nulls are preserved."""
    return (
        F.when(gender.isin("M", "m"), "M")
        .when(gender.isin("F", "f"), "F")
        .when(gender.isNotNull(), "other")
    )


def normalize_zip_code(zip_code: Column) -> Column:
    """Return the first five digits of a well-formed ZIP or ZIP+4 code, else null."""
    code = F.trim(zip_code)
    return F.when(code.rlike(_ZIP_CODE_PATTERN), F.substring(code, 1, 5))

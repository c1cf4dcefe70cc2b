"""Release version parsing and release row predicates, using exact decimal comparisons."""

import math
import re
from decimal import ROUND_FLOOR, ROUND_HALF_UP, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwright.functions.values import array_literal
from shelfwright.schemas import VERSION

NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# Stored versions have four integer digits and one decimal place.
VERSION_UPPER_BOUND = Decimal(10_000)
_VERSION_STEP = Decimal("0.1")


def parse_version(text: str) -> Decimal:
    """The version that a caller gave as text. Raises ``ValueError`` unless it is a finite number."""
    if not re.fullmatch(NUMBER_PATTERN, text) or math.isinf(float(text)):
        raise ValueError(f"a release version must be a finite number, not {text!r}")
    return Decimal(text)


def parse_optional_version(text: str | None) -> Decimal | None:
    """Parse a version string with ``parse_version``, or return ``None`` if the input is ``None``."""
    return None if text is None else parse_version(text)


def get_sunset_for_version(version: Decimal) -> Decimal:
    """Return the sunset version whose files a run deletes: ``version`` rounded half up to an integer.

    For example, runs for 2.5, 3.0 and 3.1 all delete files with sunset 3.0, and no run deletes those with sunset 2.5.
    """
    return version.to_integral_value(ROUND_HALF_UP)


def versions_deleting_row(versions: list[Decimal]) -> Column:
    """Filter ``versions`` to those whose runs target the row's sunset version; see ``get_sunset_for_version``."""
    sunset_version = F.col("release_sunset_version")
    return F.filter(
        array_literal(versions, VERSION),
        lambda version: F.round(version) == sunset_version,
    )


def is_live() -> Column:
    """Check whether a release row has no sunset version."""
    return F.col("release_sunset_version").isNull()


def version_equals(column: str, version: Decimal) -> Column:
    """Check for exact equality. A version the column cannot represent, such as 2.55, matches no rows."""
    floored_version = _floor_version(version)
    return (
        F.col(column) == F.lit(floored_version)
        if floored_version == version
        else F.lit(False)
    )


def is_live_as_of(version: Decimal) -> Column:
    """Check whether a release row was published and not yet sunset as of ``version``."""
    as_of = F.lit(_floor_version(version))
    return (F.col("release_version") <= as_of) & (
        is_live() | (F.col("release_sunset_version") > as_of)
    )


def _floor_version(version: Decimal) -> Decimal:
    return max(-VERSION_UPPER_BOUND, min(version, VERSION_UPPER_BOUND)).quantize(
        _VERSION_STEP, ROUND_FLOOR
    )

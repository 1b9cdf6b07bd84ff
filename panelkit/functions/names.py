"""Place names: splitting 'place, state' and printing area labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelkit.functions.parsing import as_column, trim_space

# Printed in place of a missing part, so such rows stay selectable by label.
MISSING_TEXT = "<NA>"

# Separator between place and code in an area label (an em dash).
LABEL_DASH = " — "


def county_part(name: Column | str) -> Column:
    """Text before the first comma, trimmed; the whole trimmed name when there is no comma."""
    parts = F.split(as_column(name), ",", 2)
    return trim_space(F.get(parts, 0))


def state_part(name: Column | str) -> Column:
    """Text after the first comma, trimmed; null when there is no comma or no name.

    Multi-state codes such as 'NY-NJ-PA' stay one value, and a second comma
    stays inside the state text.
    """
    parts = F.split(as_column(name), ",", 2)
    return trim_space(F.get(parts, 1))


def printable(c: Column | str) -> Column:
    return F.coalesce(as_column(c), F.lit(MISSING_TEXT))


def entity_name(county: Column | str, state: Column | str) -> Column:
    """'COUNTY, STATE' with missing parts printed as '<NA>'."""
    return F.concat(printable(county), F.lit(", "), printable(state))


def series_key(key: Column | str = "cbsa", state: Column | str = "STATE") -> Column:
    """'cbsa, STATE': the balance-of-state code is a different area in each state."""
    return F.concat(printable(key), F.lit(", "), printable(state))


def entity_label(county: Column | str, state: Column | str, key: Column | str) -> Column:
    """'COUNTY (STATE) — cbsa', the label the entity picker offers."""
    return F.concat(
        printable(county), F.lit(" ("), printable(state), F.lit(")" + LABEL_DASH), printable(key)
    )

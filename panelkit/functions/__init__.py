"""Column expressions: lenient parsing, names and labels, measures and growth rates."""

from panelkit.functions.measures import (
    BOTH_UP,
    BUCKETS,
    DEBT_UP_ONLY,
    NEITHER_UP,
    POP_UP_ONLY,
    POPULATION_YEARS,
    cagr,
    fractional_year,
    growth_bucket,
    growth_gap,
    is_up,
    midpoint,
    percent,
    period_label,
    population_column,
    population_for_year,
    quarter_number,
    ratio_to_positive,
    rebased,
    round_half_even,
    time_order,
)
from panelkit.functions.names import (
    LABEL_DASH,
    MISSING_TEXT,
    county_part,
    entity_label,
    entity_name,
    printable,
    series_key,
    state_part,
)
from panelkit.functions.parsing import (
    finite,
    nan_to_null,
    normalize_key,
    to_number,
    to_whole,
    trim_space,
)

__all__ = [
    "BOTH_UP",
    "BUCKETS",
    "DEBT_UP_ONLY",
    "LABEL_DASH",
    "MISSING_TEXT",
    "NEITHER_UP",
    "POPULATION_YEARS",
    "POP_UP_ONLY",
    "cagr",
    "county_part",
    "entity_label",
    "entity_name",
    "finite",
    "fractional_year",
    "growth_bucket",
    "growth_gap",
    "is_up",
    "midpoint",
    "nan_to_null",
    "normalize_key",
    "percent",
    "period_label",
    "population_column",
    "population_for_year",
    "printable",
    "quarter_number",
    "ratio_to_positive",
    "rebased",
    "round_half_even",
    "series_key",
    "state_part",
    "time_order",
    "to_number",
    "to_whole",
    "trim_space",
]

"""Row filters of the panel and the default view every report starts from."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import entity_label, entity_name
from panelkit.functions.names import LABEL_DASH, MISSING_TEXT


def drop_empty_ranges(panel: DataFrame) -> DataFrame:
    """Drop rows where both bounds are missing; they carry no debt information."""
    return panel.where(F.col("low").isNotNull() | F.col("high").isNotNull())


def default_view(panel: DataFrame) -> DataFrame:
    """The rows every report sees by default: some bound present and a full period.

    The default year range and quarter set cover every observed value, but a
    row without a year or quarter can never fall inside them.
    """
    return drop_empty_ranges(panel).where(F.col("year").isNotNull() & F.col("qtr").isNotNull())


def filter_period(
    panel: DataFrame,
    years: tuple[int, int] | None = None,
    quarters: Iterable[int] | None = None,
) -> DataFrame:
    """Inclusive year range and quarter set; rows with a null year or quarter never pass.

    An empty quarter set keeps no rows.
    """
    cond = F.col("year").isNotNull() & F.col("qtr").isNotNull()
    if years is not None:
        cond = cond & F.col("year").between(int(years[0]), int(years[1]))
    if quarters is not None:
        qs = [int(q) for q in quarters]
        if not qs:
            return panel.where(F.lit(False))
        cond = cond & F.col("qtr").isin(qs)
    return panel.where(cond)


def filter_state(panel: DataFrame, state: str | None = None) -> DataFrame:
    """Exact, case-sensitive match on the whole state text; 'NY' does not match 'NY-NJ-PA'."""
    if state is None:
        return panel
    return panel.where(F.col("STATE") == F.lit(state))


def with_labels(panel: DataFrame) -> DataFrame:
    """Add `cbsa_label` ('COUNTY (STATE) — cbsa') and `CBSA_NAME` ('COUNTY, STATE')."""
    return panel.withColumns(
        {
            "cbsa_label": entity_label("COUNTY", "STATE", "cbsa"),
            "CBSA_NAME": entity_name("COUNTY", "STATE"),
        }
    )


def filter_entities(panel: DataFrame, labels: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Keep rows whose `cbsa_label` is selected; no selection (or an empty one) keeps all.

    A selection given as a DataFrame of labels is applied as a semi join, so
    large selections never pass through the Spark driver.  Labels end with the
    area's code, so a list of them also filters on `cbsa`, which the scan of a
    stored panel can use to skip files.
    """
    if labels is None:
        return panel
    if isinstance(labels, DataFrame):
        chosen = labels.select(F.col(labels.columns[0]).alias("cbsa_label")).distinct()
        return panel.join(chosen, "cbsa_label", "left_semi")
    if len(labels) == 0:
        return panel
    codes = {label.rsplit(LABEL_DASH, 1)[-1] for label in labels}
    known = F.col("cbsa").isin(sorted(codes - {MISSING_TEXT}))
    if MISSING_TEXT in codes:
        known = known | F.col("cbsa").isNull()
    return panel.where(known & F.col("cbsa_label").isin(list(labels)))


def require_metric(panel: DataFrame, metric: str = "mid") -> DataFrame:
    """Drop rows whose chosen measure is missing, before endpoints or bases are picked."""
    return panel.where(F.col(metric).isNotNull())


def filter_buckets(growth: DataFrame, buckets: Sequence[str] | None = None) -> DataFrame:
    """Keep the chosen growth quadrants: all by default, none for an empty list."""
    if buckets is None:
        return growth
    if len(buckets) == 0:
        return growth.where(F.lit(False))
    return growth.where(F.col("bucket").isin(list(buckets)))


@dataclass(frozen=True)
class Selection:
    """What a user picked for all report pages at once; None keeps everything.

    `years` is an inclusive range, an empty `quarters` keeps no rows, and an
    empty list of `labels` keeps every area.
    """

    years: tuple[int, int] | None = None
    quarters: Sequence[int] | None = None
    state: str | None = None
    labels: Sequence[str] | DataFrame | None = None

    def of(self, view: DataFrame) -> DataFrame:
        """The selected rows of the default view, labelled."""
        rows = filter_state(filter_period(view, self.years, self.quarters), self.state)
        return filter_entities(with_labels(rows), self.labels)

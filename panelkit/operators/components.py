"""Connected components of the graph linking area codes and area names.

Every panel row links its code to its name.  Codes connected through shared
names (and names through shared codes), to any length, form one component:
a renamed area, or several codes filed under one name.  Components are found
by min-label propagation on the code side: each round, a name takes the
smallest label among its codes and each code the smallest label among its
names; then every code jumps to its label's label (labels are codes of the
same component, so this is safe) until no label changes.  The jump halves
long chains each round, so a chain of length L takes about log2(L) rounds
instead of L.  Each round is two grouped aggregations over the de-duplicated
edges and a join of the label table with itself; the label table is
checkpointed to the shared folder every round, so lineage stays short and a
lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import entity_name
from panelkit.sources.store import ensure_checkpoint_dir


def code_name_edges(view: DataFrame) -> DataFrame:
    """Distinct (cbsa, name) links of rows with a code; name is 'COUNTY, STATE'."""
    keyed = view.where(F.col("cbsa").isNotNull())
    return keyed.select("cbsa", entity_name("COUNTY", "STATE").alias("name")).distinct()


def propagate_labels(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(cbsa, component) where component is the smallest code of the code's component.

    Runs until no label changes (at most one round per node on a path, so it
    always ends); `max_rounds` only guards against runaway input and raises
    when reached rather than returning partial labels.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    labels = edges.select("cbsa").distinct().withColumn("label", F.col("cbsa")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        by_name = (
            edges.join(labels, "cbsa").groupBy("name").agg(F.min("label").alias("name_label"))
        )
        updated = (
            edges.join(by_name, "name")
            .groupBy("cbsa")
            .agg(F.min("name_label").alias("new_label"))
        )
        spread = labels.join(updated, "cbsa").select(
            "cbsa", "label", F.least("label", "new_label").alias("_next")
        )
        parents = spread.select(F.col("cbsa").alias("_parent"), F.col("_next").alias("_parent_label"))
        jumped = spread.join(parents, spread._next == parents._parent, "left")
        compared = jumped.select(
            "cbsa",
            F.least("_next", F.coalesce("_parent_label", "_next")).alias("label"),
            F.col("label").alias("_previous"),
        ).withColumn("_moved", F.col("label") < F.col("_previous")).drop("_previous").checkpoint()
        moved = compared.where("_moved").limit(1).count()
        labels = compared.drop("_moved")
        if moved == 0:
            return labels.withColumnRenamed("label", "component")
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"labels still changing after {rounds} rounds")


def name_key_components(view: DataFrame) -> DataFrame:
    """Per code: its component (smallest code in it) and the numbers of codes and names in it."""
    edges = code_name_edges(view)
    labels = propagate_labels(edges)
    sizes = (
        edges.join(labels, "cbsa")
        .groupBy("component")
        .agg(
            F.count_distinct("cbsa").alias("keys"),
            F.count_distinct("name").alias("names"),
        )
    )
    return labels.join(sizes, "component").select(
        "cbsa", "component", F.col("keys").cast("bigint"), F.col("names").cast("bigint")
    )

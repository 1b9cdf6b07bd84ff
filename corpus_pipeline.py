"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as Parquet and read again,
so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.mixing import mix
from panelkit.llm.near_duplicates import keep_one_per_class
from panelkit.llm.packing import pack
from panelkit.llm.pseudonyms import replace_personal_data
from panelkit.llm.selection import keep_selected
from panelkit.llm.tokens import tokenizer_path
from panelkit.plans.common import table_path
from panelkit.sources.store import store_table


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the importance resampling rejects."""
    return keep_selected(docs, spark.read.parquet(table_path(data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return keep_one_per_class(docs)


def replace_private_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    replaced = docs.withColumn("text", replace_personal_data("text", key="corpus"))
    if "n_chars" not in docs.columns:
        return replaced
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin out documents until every source has its share of the words."""
    return mix(docs).repeat(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences; one row per piece."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", select_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("personal data", replace_private_values),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = store_table(spark, stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '_')}")
    return docs

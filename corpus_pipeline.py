"""From raw documents to the token ids of a training mix.

Each stage takes (spark, documents, table folder) and works on all that the
stage before it kept.  ``run`` writes every stage's result to the cluster's
shared folder and reads it back, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import language, mixing, pieces, repeats, shingle_join
from ledgerlake.llm.tables import numbered, written
from ledgerlake.sources.tables import read_table

#: Least probability of the predicted language.
LEAST_CERTAINTY = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or of uncertain language; fill in a missing ``lang``."""
    model = language.fit_languages(docs, F.lit(True))
    # The columns travel under other names, as documents may have a column called like one of the results.
    names = {c: f"given_{i}" for i, c in enumerate(docs.columns)}
    found = language.identify_languages(docs.select("text", *(F.col(c).alias(name) for c, name in names.items())), model, *names.values())
    kept = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY))
    filled = {"lang": F.coalesce(names["lang"], "lang_pred")}
    return kept.select(*(filled.get(c, F.col(name)).alias(c) for c, name in names.items()))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies, keep one row: that with the smallest id, or any if none has an id.

    Rows are told apart by a number of their own, so ids may repeat or be missing.
    """
    rows, row = numbered(docs, "numbered-documents")
    groups = shingle_join.link_documents(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row))
    first = rows.select("doc_id", row).join(groups, row).groupBy("component_id").agg(least.alias("first")).select(f"first.{row}")
    return rows.join(first, row, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out long passages that an earlier document already has."""
    return repeats.without_repeats(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use the documents of each source as often as its weight asks for, some more than once, some never."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return pieces.encode_documents(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

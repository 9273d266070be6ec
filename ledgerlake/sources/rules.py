"""Reading keyword rules kept as a JSON file.

The file is one JSON object mapping each keyword to its labels, in rule
order: ``{"keyword": {"category": ..., "subcategory": ..., "type": ...,
"confidence": ...}, ...}``.  Object key order is the rule order (it breaks
ties between equally long keywords), so it is taken from
``json_object_keys`` rather than from a map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_LABELS = "struct<category:string,subcategory:string,type:string,confidence:double>"


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """The rules as a table: rule_order, keyword, category, subcategory,
    type, confidence (missing labels NULL)."""
    text = spark.read.text(path, wholetext=True).select(F.col("value").alias("doc"))
    keyed = text.select(
        "doc", F.posexplode(F.json_object_keys("doc")).alias("rule_order", "keyword")
    )
    labels = F.from_json("doc", f"map<string,{RULE_LABELS}>")
    return keyed.select(
        F.col("rule_order").cast("int").alias("rule_order"), "keyword",
        labels[F.col("keyword")].alias("l"),
    ).select("rule_order", "keyword", "l.category", "l.subcategory", "l.type", "l.confidence")

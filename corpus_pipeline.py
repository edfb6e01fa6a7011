"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads the documents that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.llm.decontamination import without_benchmark_text
from logtally.llm.near_duplicates import without_near_duplicates
from logtally.llm.packing import packed_sequences
from logtally.llm.quality_rules import passing_documents
from logtally.llm.secrets import without_secrets
from logtally.llm.tables import read, stored

STAGES = [
    ("quality rules", passing_documents),
    ("near duplicates", without_near_duplicates),
    ("benchmark text", without_benchmark_text),
    ("secrets", without_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

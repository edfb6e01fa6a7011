"""Bounded samples of labelled documents, for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents: ``text, quality, toxic``.

    Labels are taken in the order of a hash of ``doc_id``, so the sample does not
    depend on how the tables are stored.  Labels without an id or a rating are
    left out.  The sample's ids, bounded by ``rows``, are broadcast, so the texts
    of other documents are not moved.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
              .select("doc_id", "quality", "toxic").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", "quality", "toxic"))

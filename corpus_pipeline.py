"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on what the stage before it kept; all but
the last return the columns of ``docs``.  ``folder`` holds the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from changeflow.llm import frames, near_copies, packing, quality, secret_scan, toxicity


def _apart(docs: DataFrame) -> DataFrame:
    """The text beside one column with all others, so that new columns clash with none."""
    return docs.select("text", F.struct("doc_id", *(c for c in docs.columns if c not in ("text", "doc_id"))).alias("_row"))


def _together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a rule of the prose policy; NULL and empty texts fail."""
    frames.ready(spark)
    return _together(quality.ledger(_apart(docs)).where(quality.passes("prose-1")), docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents likelier toxic than not, by a model fitted to the labelled ones."""
    model = toxicity.train(docs, frames.table(spark, folder, "labels"))
    return _together(toxicity.score(_apart(docs), model).where("score < 0.5"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group that similarity links.

    Rows that share an id are one document.  Of rows with the same id and text one stays.
    Documents without an id are compared only for equal texts."""
    frames.ready(spark)
    found = near_copies.components(docs.where("doc_id IS NOT NULL"), width=5, percent=80)
    kept = docs.join(found.where("component_id != doc_id").select("doc_id"), "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in texts by their kind in brackets."""
    frames.ready(spark)
    return secret_scan.mask(docs, secret_scan.train(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    frames.ready(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality", drop_poor),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, storing the result of each."""
    docs = frames.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = frames.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""The corpus pipeline: raw documents to packed training sequences.

Each stage takes the documents that the one before left, and writes its result as
Parquet to the folder that all executors share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselearn.llm import queries
from sparselearn.llm.byte_bpe import tokenizer_from_json
from sparselearn.llm.components import connected_components
from sparselearn.llm.line_dedup import drop_common_lines
from sparselearn.llm.quality_classifier import fit_quality_model
from sparselearn.llm.simhash import fingerprint, fingerprint_links
from sparselearn.llm.substring_dedup import drop_repeated_passages
from sparselearn.llm.tables import stored
from sparselearn.session import read_table


def _rewritten(documents: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``documents`` with the texts that ``operator`` gives, and lengths brought up to date.

    The operator gets the other columns as one, so none of them can clash with its own.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text")).alias("__others")
    texts = operator(documents.select("doc_id", "text", others))

    def column(name: str) -> Column:
        if name == "text":
            return F.col("text")
        if name == "n_chars":
            return F.char_length("text").cast(documents.schema[name].dataType).alias(name)
        return F.col("__others")[name].alias(name)

    return texts.select(*map(column, documents.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = read_table(spark, sf_dir, "labels").where(~queries.held_out())
    return docs.where(fit_quality_model(docs, labels).score(F.col("text")) >= 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return _rewritten(docs, drop_common_lines)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id.

    Among texts with one id, a hash decides.  Rows without an id come last.  Of
    rows with the same id and text one stays.
    """
    key = ["__doc", "__digest"]
    last = F.lit((1 << 63) - 1)
    known = docs.withColumns({"__doc": F.coalesce(F.col("doc_id").cast("bigint"), last), "__digest": F.xxhash64("text")})
    prints = known.select(*key, fingerprint(F.col("text")).alias("fingerprint"))
    firsts = stored(prints.groupBy("fingerprint").agg(F.min(F.struct(*key)).alias("first")), "fingerprints")
    groups = connected_components(fingerprint_links(firsts.select("fingerprint")))
    grouped = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    kept = grouped.groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first"))
    found = known.join(kept.select("first.*"), key, "left_semi").dropDuplicates(key)
    return found.select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds."""
    return _rewritten(docs, drop_repeated_passages)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    codec = tokenizer_from_json(queries.tokenizer_file("byte_bpe_50k.json"))
    return queries.pack_documents(docs, codec)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", keep_one_of_similar),
    ("substring dedup", drop_repeats),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs

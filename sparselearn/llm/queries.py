"""Each operator applied to its whole table, with the figures that sum it up.

Every function takes the session and the folder of the tables.  Vocabulary files
are read from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselearn.llm import byte_bpe as bpe
from sparselearn.llm.conversation_repair import repair, repair_plans, turns_sha256
from sparselearn.llm.embedding_dedup import near_duplicate_vectors
from sparselearn.llm.fill_in_middle import move_middles, restored
from sparselearn.llm.language_scores import score_texts
from sparselearn.llm.line_dedup import drop_common_lines
from sparselearn.llm.packing import cut_tokens, pack
from sparselearn.llm.quality_classifier import fit_quality_model
from sparselearn.llm.quality_rules import judge, order_rules
from sparselearn.llm.simhash import near_duplicates
from sparselearn.llm.substring_dedup import drop_repeated_passages
from sparselearn.llm.tables import stored
from sparselearn.llm.token_counts import count_tokens
from sparselearn.session import read_table

#: Tokens of a training sequence, and the token that ends a document.
SEQUENCE_TOKENS, END_TOKEN = 1024, 2
#: Documents with more tokens than this are over the limit.
TOKEN_LIMIT = 4096


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept apart for judging the quality classifier."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality of every document."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, read_table(spark, data_dir, "labels").where(~held_out()))
    scored = documents.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    documents = read_table(spark, data_dir, "documents")
    verdict = judge(F.col("text"), order_rules(documents))
    return documents.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    codec = bpe.tokenizer_from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = bpe.encode_text(F.col("text"), codec)
    rows = read_table(spark, data_dir, "documents").select("doc_id", ids.alias("ids"))
    return rows.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        bpe.ids_sha256(F.col("ids")).alias("ids_sha256"),
        F.sha2(bpe.decode_ids(F.col("ids"), codec), 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    codec = bpe.tokenizer_from_json(tokenizer_file("byte_bpe_50k.json"))
    return pack_documents(read_table(spark, data_dir, "documents"), codec)


def pack_documents(documents: DataFrame, codec: str) -> DataFrame:
    pieces = cut_tokens(bpe.encode_text(F.col("text"), codec), SEQUENCE_TOKENS, END_TOKEN)
    placed = pack(documents.select("doc_id", F.inline(pieces)), SEQUENCE_TOKENS)
    return placed.withColumn("length", F.col("length").cast("bigint"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return (
        read_table(spark, data_dir, "documents")
        .select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
            count_tokens(F.col("text"), model).alias("n_tokens"),
        )
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
    )


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that many share."""
    kept = drop_common_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages found earlier.

    The digest is that of the words left, joined by one space.
    """
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns of each of ``conversations``.

    ``conversations`` holds distinct ``conv_id``; one without ``turns`` has no faults.
    """
    plans = stored(repair_plans(turns), "repair_plans")
    digests = turns_sha256(repair(turns, plans)).withColumnRenamed("conv_id", "repaired_id")
    rows = conversations.join(plans.withColumnRenamed("conv_id", "planned_id"), F.col("conv_id").eqNullSafe(F.col("planned_id")), "left")
    rows = rows.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left")
    counts = "gaps", "blank", "duplicate", "truncated", "illegal", "cost"
    return rows.select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text and of the text restored from it."""
    moved = move_middles(read_table(spark, data_dir, "documents"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth of them is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])

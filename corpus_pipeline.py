"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage consumes the previous stage's output. Results are materialized as Parquet on shared
storage, so losing an executor recomputes at most part of one stage. Each intermediate result is
deleted once the next stage has been written, so copies of the corpus do not accumulate.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm import bpe
from sojourn.llm.boilerplate import remove_boilerplate
from sojourn.llm.decontamination import decontaminate
from sojourn.llm.frames import (
    frugal,
    read_documents,
    read_table,
    pack_row,
    unpack_row,
    utf8,
)
from sojourn.llm.language import UNDETERMINED, identify_languages, train_language_model
from sojourn.llm.near_duplicates import drop_near_duplicates
from sojourn.llm.queries import VOCABULARY
from sojourn.operators.keyed import join_lookup, with_join_hint
from sojourn.storage.scratch import materialize, materialized

# Minimum fraction of a document's words that must be in its dominant language.
MIN_LANGUAGE_SHARE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or with no language covering at least half of their words.

    The model is trained on the documents' own `lang` column. Unlabeled documents are classified
    like any other, but if all documents are unlabeled, none can be identified.

    The prediction depends only on the text, so only the hashes of rejected texts are materialized.
    """
    digest = F.unhex(F.sha2(utf8("text"), 256))
    predictions = identify_languages(docs.select("text"), train_language_model(docs))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SHARE
    )
    with frugal(spark):
        rejected = materialize(
            predictions.filter(~is_identified).select(digest.alias("digest")).distinct()
        )
    return unpack_row(
        join_lookup(
            pack_row(docs, digest=digest),
            with_join_hint(rejected),
            ["digest"],
            "left_anti",
        )
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute `n_chars`.

    All rows are preserved, including null texts. Duplicates keep their content for the next stage.
    """
    packed = remove_boilerplate(
        pack_row(docs, text=F.col("text"), host=F.col("source")), "host"
    )
    cleaned = unpack_row(
        packed, text=F.col("text"), n_chars=F.length("text").cast("long")
    )
    return cleaned.to(docs.schema.toNullable())


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first per group. Null texts count as empty."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count and whether the round trip is byte-exact.

    A null text has no tokens. `doc_id` is the only input column retained.
    """
    tokenizer = bpe.Tokenizer(spark, bpe.read_ranks(VOCABULARY))
    encoded = docs.select(
        "doc_id", "text", tokenizer.round_trip("text").alias("tokens")
    ).select(
        "doc_id",
        F.col("tokens.ids").alias("token_ids"),
        F.array_size("tokens.ids").cast("long").alias("n_tokens"),
        (utf8("tokens.decoded") == utf8("text")).alias("lossless"),
    )
    with frugal(spark):
        return materialize(encoded)


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return token IDs for those that pass."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, (_, encode) = STAGES
    with ExitStack() as cleanup_stack:
        for _, stage in cleaning_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
        # The final stage materializes its own output, which remains readable after cleanup.
        return encode(spark, docs, sf_dir)

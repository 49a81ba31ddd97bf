"""Queries that run each corpus operator with standard settings on the full tables in a folder."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm import bpe, url_filters, warc
from sojourn.llm.boilerplate import remove_boilerplate
from sojourn.llm.decontamination import detect_contamination
from sojourn.llm.frames import read_documents, read_table, utf8
from sojourn.llm.language import identify_languages, train_language_model
from sojourn.llm.near_duplicates import near_duplicate_classes
from sojourn.llm.quality import score_quality, train_quality_model
from sojourn.llm.substrings import remove_repeated_substrings
from sojourn.llm.top_k import quantize, top_k
from sojourn.storage.scratch import create_scratch_folder

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The (action, host, path) rules applied by `url_verdicts`.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by quantised inner product."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes and return per-document stats and result digests."""
    deduplicated = remove_repeated_substrings(
        read_documents(spark, folder).select("doc_id", "text")
    )
    num_bytes = F.octet_length(utf8("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept")).alias("n_removed"),
        F.array_size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC, with duplicate payloads as revisit records, and read the records back."""
    output_folder = create_scratch_folder(spark, "archives")
    archives = warc.archive_pages(
        read_table(spark, folder, "pages"), output_folder.path
    )
    return warc.page_records(warc.read_chunks(archives))


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact and near-duplicate documents into classes, each identified by its smallest id."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed and the matching rule. The default is to allow."""
    rule_columns = dict(zip(("action", "host", "path"), zip(*URL_RULES)))
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filters.apply_url_rules(
        pages, spark.createDataFrame(pa.table(rule_columns))
    ).drop("url")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove per-site boilerplate lines from each document, using `source` as the site."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(documents, host="source")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = _in_fold(2, of=4)
    model = train_language_model(
        read_table(spark, folder, "documents").filter(~held_out)
    )
    predictions = identify_languages(read_documents(spark, folder), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    return detect_contamination(
        documents, read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.array_size("hit_words").cast("long").alias("n_hit"),
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.array_size("hit_words") > 0).alias("contaminated"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer(spark, bpe.read_ranks(VOCABULARY))
    tokens = tokenizer.round_trip("text", packed=True).alias("tokens")
    encoded = read_documents(spark, folder).select("doc_id", tokens)
    return encoded.select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    held_out = _in_fold(0, of=5)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    model = train_quality_model(read_table(spark, folder, "documents"), labels)
    scored = score_quality(read_documents(spark, folder), model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, given `of` folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )

"""Near-duplicate detection with weighted MinHash over TF-IDF word shingles.

1. Remove exact duplicates and compute each shingle's document frequency over the distinct texts.
2. Keep only the weight of shingles unique to one text, since they can never match. Skip signatures
   for texts with too much unique weight to reach the threshold with any other text.
3. Compute signatures for the remaining texts by improved consistent weighted sampling (Ioffe,
   "Improved consistent sampling, weighted minhash and L1 sketching", 2010), and split them into
   locality-sensitive hashing (LSH) bands.
4. Group texts that share a band and verify each against the most representative one, the centre.
   Verify unmatched texts against the rest of their group, in tiles of bounded size. A large cluster
   of near duplicates thus costs one comparison per text, without missing any match within a band.
5. Take the connected components of the verified edges as the near-duplicate classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm import arrays, weighted_sets
from sojourn.llm.census import PACKED_BLOCK_SCHEMA, FingerprintCounter
from sojourn.llm.frames import frugal, explode_range, pack_row, unpack_row, utf8
from sojourn.llm.words import folded_letters_and_digits, iter_word_batches
from sojourn.operators.components import connected_components
from sojourn.operators.keyed import join_lookup
from sojourn.storage.scratch import materialize, materialized

# Only used to choose the number of buckets in which shingles are counted.
_BYTES_PER_WORD = 6
_ROUNDING_TOLERANCE = 1e-9
# Each text counts as at least this many shingles, which also limits the number of texts per block.
_MIN_BLOCK_CAPACITY = 500
# Small probe sets are cheap to replicate, so their candidate blocks shrink by up to this factor.
_FINER_BLOCKS = 8
_VECTOR_SCHEMA = "node long, weight double, shared double, shingles int, terms binary, bands array<long>"
_TILE_KEYS = ["centre", "probe_block", "block"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    A pair exactly at the threshold shares no band with a probability of at most
    `(1 - threshold ** band_rows) ** bands`, which is 0.00007 for the defaults. `block_shingles`
    limits the memory used per comparison and has no effect on the result.

    IDF ranges from 1, for a shingle in a single text, down to `least_idf`, for one in every text.
    A cluster of near duplicates makes its own shingles common, so with a `least_idf` of 0 the
    largest clusters would be the most likely to go undetected. With the default, texts that share
    8/9 of their shingles reach the threshold in any corpus, and texts that share under 2/3 never do.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    least_idf: float = 0.5
    bands: int = 24
    band_rows: int = 5
    block_shingles: int = 500_000


def near_duplicate_classes(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return the `doc_id`, `class_id` and `class_size` (in rows) for each input row.

    Two texts share an edge if the weighted Jaccard similarity of their shingles reaches the
    threshold. A class is a connected component, identified by its smallest id. Words are lowercased
    runs of letters and digits. A shingle's weight is its frequency in the text times its IDF,
    `ln((1 + n) / df)` scaled to the range set by `rule`. `n` and `df` count distinct texts, so exact
    duplicates do not affect similarity.

    A text shorter than the shingle width forms a single shingle. Texts without words are grouped
    only with their exact duplicates, and null text is treated as empty. `class_id` is null only if
    every id in the class is null.
    """
    members = _component_members(docs, rule, text_col, id_col)
    classes = members.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    assignments = join_lookup(members, classes, ["component"])
    return assignments.withColumn("copy", explode_range(F.col("copies"))).select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per class of `near_duplicate_classes`.

    The row with the smallest id is kept. Null ids sort last, and the text digest breaks ties.
    """
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "digest")
    representatives = (
        _component_members(docs, rule, text_col, id_col)
        .groupBy("component")
        .agg(F.min_by(F.struct("doc_id", "digest", "copies"), sort_key).alias("winner"))
        .select(
            _identity(F.col("winner.doc_id"), F.col("winner.digest")), "winner.copies"
        )
    )
    representatives = materialize(representatives)
    keyed_df = pack_row(docs, identity=_identity(F.col(id_col), _digest(text_col)))
    deduplicated_df = join_lookup(keyed_df, representatives, ["identity"], "left_semi")
    if not representatives.filter(F.col("copies") > 1).isEmpty():
        deduplicated_df = deduplicated_df.dropDuplicates(["identity"])
    return unpack_row(deduplicated_df)


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(utf8(text_col), 256))


def _identity(doc_id: Column, digest: Column) -> Column:
    return F.concat(digest, utf8(doc_id.cast("string"))).alias("identity")


def _component_members(
    docs: DataFrame, rule: SimilarityConfig, text_col: str, id_col: str
) -> DataFrame:
    """Return each distinct (`doc_id`, `digest`) with its row count (`copies`) and `component`."""
    distinct_texts = (
        docs.select(_digest(text_col).alias("digest"), utf8(text_col).alias("content"))
        .dropDuplicates(["digest"])
        .withColumn("node", F.monotonically_increasing_id())
    )
    with frugal(docs.sparkSession), materialized(distinct_texts) as texts:
        nodes = materialize(texts.select("digest", F.col("node").cast("string")))
        vectors = materialize(_build_vectors(texts, rule))
    edges = _similarity_edges(vectors, rule).select(
        *[F.col(name).cast("string") for name in ("node", "other")]
    )
    components = join_lookup(nodes, connected_components(edges), ["node"]).select(
        "digest", F.coalesce("component", "node").alias("component")
    )
    members = docs.groupBy(
        F.col(id_col).alias("doc_id"), _digest(text_col).alias("digest")
    ).agg(F.count("*").alias("copies"))
    return materialize(join_lookup(members, components, ["digest"]))


def _build_vectors(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compute weights and LSH bands for texts with enough shared weight to reach the threshold."""
    num_texts, total_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("content"))
    ).first()
    fields = [("node", "i8"), ("frequency", "i4")]
    census = FingerprintCounter(
        texts.sparkSession, num_texts + (total_bytes or 0) / _BYTES_PER_WORD, fields
    )
    packed_blocks = texts.select("node", "content").mapInArrow(
        partial(_emit_shingles, census, rule), PACKED_BLOCK_SCHEMA
    )
    return census.count(packed_blocks).mapInArrow(
        partial(_compute_signatures, census, rule, num_texts), _VECTOR_SCHEMA
    )


def _shingles(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle in `texts`."""
    parts = [
        (batch.words.hashes(), batch.text)
        for batch in iter_word_batches(texts, folded_letters_and_digits)
    ]
    word_hashes, text_idx = map(np.concatenate, zip(*parts))
    word_counts = np.bincount(text_idx, minlength=len(texts))
    # Zero padding separates the texts and completes the single shingle of a short text.
    padded = np.zeros(len(word_hashes) + width * len(texts), np.uint64)
    padded[np.arange(len(word_hashes)) + width * text_idx] = word_hashes
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(word_counts + width)[:-1], shingle_counts
    )
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = hashes * arrays.GOLDEN_RATIO_64 + padded[starts + offset]
    return arrays.mix64(hashes), np.repeat(np.arange(len(texts)), shingle_counts)


def _emit_shingles(
    census: FingerprintCounter,
    rule: SimilarityConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator:
    """Emit a record per distinct shingle of each text, plus metadata with its shingle count."""
    origin_ids = census.homes()
    for batch in batches:
        for rows in arrays.batch_slices(batch["content"], 2 * arrays.SLICE_SIZE):
            nodes = batch["node"][rows].to_numpy()
            hashes, text_idx = _shingles(
                arrays.decoded(batch["content"][rows]), rule.shingle_words
            )
            text_shingle_keys = hashes + text_idx.astype(np.uint64)
            order = np.argsort(text_shingle_keys)
            run_starts, frequency = arrays.find_runs(text_shingle_keys[order])
            unique_idx = order[run_starts]
            shingle_counts = np.bincount(text_idx, minlength=len(nodes))
            yield census.send(
                next(origin_ids),
                census.records(
                    hashes[unique_idx],
                    node=nodes[text_idx[unique_idx]],
                    frequency=frequency,
                ),
                census.records(
                    np.zeros(len(nodes)), node=nodes, frequency=shingle_counts
                ),
            )


def _compute_signatures(
    census: FingerprintCounter,
    rule: SimilarityConfig,
    corpus_texts: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shingles, metadata in census.receive(batches):
        vectors = _compute_weights(shingles, metadata, corpus_texts, rule.least_idf)
        shared_weight = vectors["shared"].to_numpy()
        total_weight = vectors["weight"].to_numpy()
        candidates = vectors.filter(
            shared_weight >= (rule.threshold - _ROUNDING_TOLERANCE) * total_weight
        )
        for rows in arrays.batch_slices(candidates["terms"]):
            term_sets = map(
                weighted_sets.from_bytes, candidates["terms"][rows].to_pylist()
            )
            bands = [
                weighted_sets.band_keys(terms, rule.bands, rule.band_rows)
                for terms in term_sets
            ]
            yield candidates[rows].append_column(
                "bands", pa.array(bands, pa.list_(pa.int64()))
            )


def _compute_weights(
    shingles: np.ndarray, metadata: np.ndarray, corpus_texts: int, min_idf: float
) -> pa.RecordBatch:
    """Compute each text's total TF-IDF weight, and the terms and weight of its shared shingles."""

    def idf(doc_frequency):
        normalized_idf = np.log((1 + corpus_texts) / doc_frequency) / np.log(
            1 + corpus_texts
        )
        return min_idf + (1 - min_idf) * normalized_idf

    metadata = metadata.take(np.argsort(metadata["node"]))
    shingles = shingles.take(np.argsort(shingles["node"], kind="stable"))
    starts, term_counts = arrays.find_runs(shingles["node"])
    nodes = shingles["node"][starts]
    shingle_counts = metadata["frequency"][np.searchsorted(metadata["node"], nodes)]

    terms = weighted_sets.make_terms(
        shingles["fingerprint"], shingles["frequency"], idf(shingles["count"])
    )
    shared_weight = np.add.reduceat(weighted_sets.weights(terms), starts)
    total_weight = shared_weight + (
        shingle_counts - np.add.reduceat(shingles["frequency"], starts)
    ) * idf(1)
    totals = {
        "node": nodes,
        "weight": total_weight,
        "shared": shared_weight,
        "shingles": shingle_counts,
    }
    return pa.record_batch({**totals, "terms": arrays.binary_array(terms, term_counts)})


def _similarity_edges(vectors: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return enough (`node`, `other`) edges to connect all similar texts that share a band."""
    threshold = rule.threshold - _ROUNDING_TOLERANCE
    candidates = materialize(_assign_band_centres(vectors))
    centres = candidates.select(
        "centre", F.col("centre").alias("node"), F.lit(1).alias("room")
    ).distinct()
    centre_edges = materialize(
        _verify_candidates(
            _assign_tiles(centres, candidates, rule.block_shingles), vectors, threshold
        )
    )

    # A text's unique weight plus its group's minimum weight is a lower bound on any pairwise union.
    group_stats = candidates.groupBy("centre").agg(
        F.min("weight").alias("least"), F.count("*").alias("n")
    )
    min_union_weight = F.col("least") + F.col("weight") - F.col("shared")
    matched = centre_edges.select(
        F.col("node").alias("centre"), F.col("other").alias("node")
    )
    unmatched = materialize(
        join_lookup(
            candidates.join(matched, ["centre", "node"], "left_anti"),
            group_stats,
            ["centre"],
        )
        .filter((F.col("n") > 1) & (F.col("shared") >= threshold * min_union_weight))
        .select("centre", "node", "room")
    )
    return centre_edges.union(
        _verify_candidates(
            _assign_tiles(unmatched, candidates, rule.block_shingles),
            vectors,
            threshold,
        )
    )


def _assign_band_centres(vectors: DataFrame) -> DataFrame:
    """Pair each text with the `centre` of each of its bands: the text with the lowest mean IDF."""
    banded = vectors.withColumn("band", F.explode("bands"))
    centre_node = F.min_by(
        "node", F.struct(F.col("weight") / F.col("shingles"), "node")
    )
    centres = banded.groupBy("band").agg(
        centre_node.alias("centre"), F.count("*").alias("texts")
    )
    effective_size = F.greatest("shingles", F.lit(_MIN_BLOCK_CAPACITY)).alias("room")
    return (
        join_lookup(banded, centres.filter(F.col("texts") > 1), ["band"], "inner")
        .filter(F.col("node") != F.col("centre"))
        .select("centre", "node", "weight", "shared", effective_size)
        .distinct()
    )


def _assign_tiles(
    probes: DataFrame, candidates: DataFrame, max_block_size: int
) -> DataFrame:
    """Replicate rows into tiles, one per pair of a centre's probe and candidate blocks."""
    probe_sizes = probes.groupBy("centre").agg(F.sum("room").alias("asked"))
    candidate_sizes = candidates.groupBy("centre").agg(F.sum("room").alias("offered"))
    block_size = F.least(
        F.greatest("asked", F.lit(max_block_size / _FINER_BLOCKS)),
        F.lit(max_block_size),
    )
    block_counts = probe_sizes.join(candidate_sizes, "centre").select(
        "centre",
        F.ceil(F.col("asked") / max_block_size).alias("probe_blocks"),
        F.ceil(F.col("offered") / block_size).alias("blocks"),
    )

    def replicate(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        return join_lookup(df, block_counts, ["centre"], "inner").select(
            "centre",
            "node",
            F.lit(block_col == "probe_block").alias("probe"),
            F.pmod(F.xxhash64("node"), F.col(f"{block_col}s"))
            .cast("int")
            .alias(block_col),
            explode_range(F.col(f"{other_block_col}s")).alias(other_block_col),
        )

    return replicate(probes, "probe_block", "block").unionByName(
        replicate(candidates, "block", "probe_block")
    )


def _verify_candidates(
    tile_rows: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return edges from each tile's probes to its candidates that reach the similarity threshold."""
    return (
        join_lookup(
            tile_rows, vectors.select("node", "weight", "terms"), ["node"], "inner"
        )
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "node")
        .mapInArrow(partial(_compare_tiles, threshold), "node long, other long")
    )


def _compare_tiles(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tile_rows = (
        row
        for batch in batches
        for rows in arrays.batch_slices(batch["terms"])
        for row in batch[rows].to_pylist()
    )
    for _, group in groupby(
        tile_rows, key=lambda row: [row[name] for name in _TILE_KEYS]
    ):
        tile = list(group)
        (probes, probe_weights, probe_terms), (
            candidates,
            candidate_weights,
            candidate_terms,
        ) = (
            _unpack_tile_side([row for row in tile if row["probe"] == is_probe])
            for is_probe in (True, False)
        )
        if len(probes) and len(candidates):
            overlap = weighted_sets.weighted_intersections(probe_terms, candidate_terms)
            is_similar = overlap >= threshold * (
                probe_weights[:, None] + candidate_weights - overlap
            )
            probe_idx, candidate_idx = _spanning_forest_edges(
                is_similar & (probes[:, None] != candidates)
            )
            if len(probe_idx):
                yield pa.record_batch(
                    {"node": probes[probe_idx], "other": candidates[candidate_idx]}
                )


def _unpack_tile_side(
    rows: list[dict],
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    nodes, weights = (
        np.array([row[name] for row in rows]) for name in ("node", "weight")
    )
    return nodes, weights, [weighted_sets.from_bytes(row["terms"]) for row in rows]


def _spanning_forest_edges(adjacency: np.ndarray) -> tuple[list[int], list[int]]:
    """Return a spanning forest of the bipartite `adjacency` matrix as row and column indices."""
    component_ids = np.arange(adjacency.shape[1])
    rows, columns = [], []
    for row in np.flatnonzero(adjacency.any(axis=1)):
        neighbours = np.flatnonzero(adjacency[row])
        ids_to_merge, first_idx = np.unique(
            component_ids[neighbours], return_index=True
        )
        component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge[0]
        rows += [row] * len(ids_to_merge)
        columns += neighbours[first_idx].tolist()
    return rows, columns

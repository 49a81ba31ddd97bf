"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

import corpus_pipeline
from sojourn.llm import bpe, queries
from sojourn.storage.files import Location
from sojourn.storage.scratch import materialize
from tests.llm.support import (
    assert_colliding_columns_preserved,
    create_dataframe,
    generate_random_words,
    with_colliding_columns,
)
from tests.support import rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEMS_SCHEMA = "item_id long, text string"
FOOTER = "\nall rights made up"


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(3)
    clean_texts = {
        n: " ".join(generate_random_words(rng, 200)) for n in [*range(12), None]
    }
    clean_texts[11] = " ".join(generate_random_words(rng, 30_000))
    benchmark_text = " ".join(generate_random_words(rng, 14))
    docs = [
        (n, text + FOOTER, "xx" if n else None, "site", 0)
        for n, text in clean_texts.items()
    ]
    docs += [
        docs[3],
        (20, None, "xx", "site", None),
        (21, "", None, None, 0),
        (22, "1234 !!!", "xx", "site", 8),
        (23, clean_texts[1], "xx", "mirror", 0),
        (24, f"{clean_texts[2]} appended", "xx", None, 0),
        (
            25,
            f"{' '.join(generate_random_words(rng, 90))} {benchmark_text}",
            "xx",
            "site",
            0,
        ),
    ]
    create_dataframe(
        spark, ITEMS_SCHEMA, [(1, benchmark_text), (None, None)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    df = with_colliding_columns(
        create_dataframe(spark, DOCUMENTS_SCHEMA, docs),
        "score",
        "host",
        "n_lines",
        "token_ids",
    )

    input_dtypes = df.dtypes
    remaining_ids = {doc[0] for doc in docs}
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, str(tmp_path)))
        assert df.dtypes == input_dtypes
        output_rows = df.collect()
        dropped_ids.append(remaining_ids - {row.doc_id for row in output_rows})
        remaining_ids -= dropped_ids[-1]
    assert dropped_ids == [{20, 21, 22}, set(), {23, 24}, {25}]
    assert len(output_rows) == len(clean_texts)
    assert all(
        (row.text, row.n_chars) == (clean_texts[row.doc_id], len(row.text))
        for row in output_rows
    )
    assert_colliding_columns_preserved(output_rows)

    tokens = corpus_pipeline.STAGES[-1][1](spark, df, str(tmp_path))
    decode = bpe.Tokenizer(spark, bpe.read_ranks(queries.VOCABULARY)).decode
    assert dict(tokens.select("doc_id", decode("token_ids")).collect()) == clean_texts
    assert set(rows(tokens, "lossless")) == {(True,)}


def test_keeps_one_intact_document_per_skewed_duplicate_group(spark, tmp_path):
    rng = random.Random(7)
    exact_duplicate, near_duplicate, *unique_texts = [
        "\n".join(" ".join(generate_random_words(rng, 20)) for _ in range(10))
        for _ in range(22)
    ]
    near_duplicate = near_duplicate.replace("\n", ". ", 6)
    variants = [
        near_duplicate.replace(word, "edited", 1)
        for word in near_duplicate.split()[5::10][:19]
    ]
    texts = [
        *[exact_duplicate + FOOTER] * 20,
        near_duplicate,
        *variants,
        *[text + FOOTER for text in unique_texts],
    ]
    docs = [(n, text, "xx", "site", len(text)) for n, text in enumerate(texts)]
    create_dataframe(spark, DOCUMENTS_SCHEMA, docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_dataframe(spark, ITEMS_SCHEMA, []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    decode = bpe.Tokenizer(spark, bpe.read_ranks(queries.VOCABULARY)).decode
    actual = rows(tokens.select("doc_id", decode("token_ids")))
    assert actual == [
        (0, exact_duplicate),
        (20, near_duplicate),
        *enumerate(unique_texts, 40),
    ]


def test_keeps_only_latest_corpus_copy_on_disk(spark, tmp_path, monkeypatch):
    rng = random.Random(11)
    shared_dir = tmp_path / "shared"
    copy_counts = []
    docs = [
        (n, " ".join(generate_random_words(rng, 200)), "xx", "site", 0)
        for n in range(10)
    ]
    create_dataframe(spark, DOCUMENTS_SCHEMA, docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_dataframe(spark, ITEMS_SCHEMA, []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    def count_corpus_copies():
        files = shared_dir.rglob("*.parquet")
        return len(
            {file.parent for file in files if "text" in pq.read_schema(file).names}
        )

    def instrument_stage(stage):
        def wrapper(*args):
            result = stage(*args)
            copy_counts.append(count_corpus_copies())
            return result

        return wrapper

    folder = Location(spark, str(shared_dir))
    monkeypatch.setattr("sojourn.storage.scratch.shared_folder", lambda _: folder)
    stages = [(name, instrument_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id") == [
        (n,) for n in range(10)
    ]
    assert (copy_counts, count_corpus_copies()) == ([0, 1, 1, 1, 1], 0)


def test_empty_input_produces_no_tokens(spark, tmp_path):
    create_dataframe(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_dataframe(spark, ITEMS_SCHEMA, []).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, rows(result)) == (
        ["doc_id", "token_ids", "n_tokens", "lossless"],
        [],
    )

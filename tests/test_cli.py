"""Test running jobs, streams and queries from the CLI against a shared input folder."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from sojourn.catalog import JOBS, QUERIES, STREAMS
from sojourn.cli import main
from sojourn.schemas import STAGED_FACTS
from tests.support import (
    CODE_LISTS,
    UPPER,
    build_response_xml,
    make_fact,
    payload,
    build_record_xml,
    rows,
    write_inputs,
)


def test_list_prints_every_catalog_entry(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS) + len(STREAMS) + len(
        QUERIES
    )


def test_queries_read_job_and_stream_output(spark, tmp_path):
    folder = write_inputs(
        tmp_path / "data",
        stored_facts=[make_fact(1, 1)],
        staged_facts=[make_fact(2, 20, batch_id=1)],
    )
    landing_path = str(tmp_path / "landing")
    output_path = str(tmp_path / "result")
    spark.createDataFrame([make_fact(3, 300, batch_id=2)], STAGED_FACTS).write.parquet(
        landing_path
    )

    main(["run", "merge_staged_rows", "--inputs", folder])
    main(
        ["stream", "merge_staged_facts", "--inputs", folder, "--landing", landing_path]
    )
    main(["query", "yearly_figures", "--inputs", folder, "--output", output_path])

    assert pq.read_table(output_path)["value"].to_pylist() == [321]
    assert pq.read_table(f"{folder}/stored_facts.parquet").num_rows == 1


def test_later_run_reuses_parsed_extract(spark, tmp_path, capsys):
    payloads = [payload(1, build_response_xml(build_record_xml({1: 4321})))]
    folder = write_inputs(tmp_path / "data", code_lists=CODE_LISTS, payloads=payloads)
    path_args = ["--inputs", folder, "--warehouse", str(tmp_path / "elsewhere")]

    main(["run", "extract_observations", *path_args])
    options = ["--parsed-extract", "--tier-threshold", "4000"]
    main(["run", "rebuild_facts_from_extract", *options, *path_args])
    main(["show", "facts", *path_args])

    assert re.search(rf"Alpha.*4321.*{UPPER}", capsys.readouterr().out)
    with pytest.raises(FileNotFoundError):
        main(["show", "nothing", *path_args])


def test_reads_raw_extract_even_when_parsed_extract_exists(spark, tmp_path):
    folder = write_inputs(
        tmp_path,
        code_lists=CODE_LISTS,
        payloads=[payload(1, build_response_xml(build_record_xml({1: 4321})))],
        raw_observations=[("A", "NG", "T", "2024", "1", "77")],
    )
    main(["run", "extract_observations", "--inputs", folder])
    assert rows(QUERIES["integer_measure"](spark, folder), "value") == [(77,)]

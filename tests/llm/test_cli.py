"""Tests for the corpus job CLI, using synthetic input files."""

import os

import pytest
from pyspark.errors import AnalysisException

from forecourt.llm.cli import JOBS, main
from tests.llm.support import DOCS_SCHEMA, create_df
from tests.support.compare import values


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    files = [
        (1, "app/LICENSE", "Released under the MIT License."),
        (2, "app/main.py", "pass"),
        (3, "notes", None),
    ]
    create_df(spark, "doc_id long, path string, text string", files).write.parquet(
        str(tmp_path / "files.parquet")
    )
    output_path = str(tmp_path / "licenses")
    argv = ["file_licenses", "--data", str(tmp_path), "--parquet", output_path]

    main(argv)
    assert values(spark.read.parquet(output_path), "doc_id", "license") == [
        (1, "MIT"),
        (2, "MIT"),
        (3, None),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)


def test_tokenizer_dir_can_be_set_by_flag(spark, tmp_path, monkeypatch, capsys):
    create_df(spark, DOCS_SCHEMA, [(4711, "a")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    monkeypatch.delenv("TOKENIZER_DIR")
    main(
        [
            "byte_pair_round_trip",
            "--data",
            str(tmp_path),
            "--tokenizer-dir",
            tokenizer_dir,
        ]
    )
    assert "|4711|1|" in capsys.readouterr().out.replace(" ", "")


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)

"""Tests for the corpus job CLI."""

import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, read_parquet_rows
from wakeline.llm.__main__ import JOBS, main


def test_save_option_writes_job_output(spark, tmp_path):
    spark.createDataFrame(
        [(1, "Under the MIT License.")], DOCUMENTS_SCHEMA
    ).write.parquet(f"{tmp_path}/documents.parquet")
    main(["license_scan", str(tmp_path), "--save", f"{tmp_path}/found.parquet"], spark)
    assert read_parquet_rows(tmp_path, "found", "doc_id", "labels") == [(1, "mit")]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)

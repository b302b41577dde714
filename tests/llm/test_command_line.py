"""Tests for running the jobs on the sample tables from the command line."""

import pytest

from stockwright.llm.__main__ import JOBS, main
from stockwright.llm.jobs import default_model_file
from tests.llm.support import load_sample_table
from tests.support import collect_tuples, sample


@pytest.fixture
def run(spark, tmp_path):
    def run_job(*args):
        main([*args, "--input", sample("sf0.001"), "--output", f"{tmp_path}/result"])
        return spark.read.parquet(f"{tmp_path}/result")

    return run_job


def test_token_encoding_round_trips_every_sample_document(spark, run):
    encoded_df = run("token_encoding", "--model-file", default_model_file())
    docs_df = load_sample_table(spark, "sf0.001", "documents")
    assert collect_tuples(encoded_df.filter("round_trips"), "doc_id") == collect_tuples(
        docs_df, "doc_id"
    )


def test_chat_examples_creates_one_example_per_sample_reply(spark, run):
    replies_df = load_sample_table(spark, "sf0.001", "conversations").filter(
        "role = 'assistant'"
    )
    assert collect_tuples(run("chat_examples"), "conv_id") == collect_tuples(
        replies_df, "conv_id"
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())

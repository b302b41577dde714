"""The command line: ``python -m stockwright.llm JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime

from stockwright.llm import jobs
from stockwright.session import build_session

JOBS = (
    jobs.language_predictions,
    jobs.text_duplicates,
    jobs.embedding_duplicates,
    jobs.benchmark_contamination,
    jobs.secret_scan,
    jobs.licence_scan,
    jobs.toxicity_scores,
    jobs.token_encoding,
    jobs.chat_examples,
    jobs.warc_round_trip,
    jobs.token_file_round_trip,
    jobs.hard_negatives,
    jobs.phrase_collocations,
)
# Each option is added only to jobs that have a parameter of the same name.
_JOB_OPTIONS = {
    "ledger": {"help": "folder of earlier scans, to scan only what is new"},
    "model_file": {"help": "the tokenizer's model (default: the one in TOKENIZER_DIR)"},
    "files": {"help": "new folder for the token files"},
    "archives": {"help": "new folder for the archives"},
    "crawled_at": {"type": datetime.fromisoformat, "help": "time of the crawl, in UTC"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="stockwright.llm", description="Run a corpus job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        for name in filter(_JOB_OPTIONS.get, inspect.signature(job).parameters):
            flag = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                flag, default=argparse.SUPPRESS, **_JOB_OPTIONS[name]
            )

    options = vars(parser.parse_args(argv))
    job, input_dir, output_dir = map(options.pop, ("job", "input", "output"))
    job(build_session(), input_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()

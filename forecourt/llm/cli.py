"""Command-line interface for the corpus jobs: ``python -m forecourt.llm <job> --data CORPUS``."""

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import getdoc, signature

from pyspark.sql import SparkSession

from forecourt.llm import queries
from forecourt.session import start_session

JOBS = (
    queries.language_predictions,
    queries.quality_grades,
    queries.toxicity_scores,
    queries.file_licenses,
    queries.url_verdicts,
    queries.ngram_jaccard_classes,
    queries.spot_signature_classes,
    queries.embedding_duplicates,
    queries.byte_pair_round_trip,
    queries.mixture_packing,
    queries.whitened_embeddings,
    queries.vector_codes,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, output_path, num_rows = (
        options.pop(name) for name in ("job", "parquet", "rows")
    )
    result_df = job(SparkSession.getActiveSession() or start_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="forecourt.llm",
        description="Jobs that prepare a text corpus for training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=getdoc(job).splitlines()[0], description=getdoc(job)
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the corpus tables"
        )
        if "tokenizer_dir" in signature(job).parameters:
            subparser.add_argument(
                "--tokenizer-dir",
                help="folder of the vocabularies (default: $TOKENIZER_DIR)",
            )
        if "archive_dir" in signature(job).parameters:
            subparser.add_argument(
                "--archive-dir",
                help="new folder for the archives (default: scratch space)",
            )
        output_group = subparser.add_mutually_exclusive_group()
        output_group.add_argument(
            "--parquet", help="write the result to this new folder"
        )
        output_group.add_argument("--rows", type=int, default=20, help="rows to print")
    return parser

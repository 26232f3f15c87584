"""Run a corpus operator on a folder of corpus tables and write the result to a new Parquet folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from plumbline.llm import queries
from plumbline.runtime import build_session, drops_intermediates

COMMANDS = {
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "language": queries.document_languages,
    "contamination": queries.benchmark_contamination,
    "text-duplicates": queries.simhash_groups,
    "vector-duplicates": queries.embedding_groups,
    "main-text": queries.page_main_texts,
    "token-counts": queries.unigram_token_counts,
    "token-ids": queries.byte_pair_ids,
    "chat": queries.chat_sequences,
    "pack": queries.packed_sequences,
    "search": queries.best_documents,
    "collapse-runs": queries.collapsed_documents,
}


@drops_intermediates()
def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(prog="plumbline.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("corpus_folder")
        subparser.add_argument("output_folder")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    COMMANDS[args.command](spark, args.corpus_folder).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()

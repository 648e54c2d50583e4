"""Command-line interface: ``python -m martwright.llm JOB CORPUS_FOLDER OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from martwright.llm import queries
from martwright.session import build_session

JOBS = {
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_grades,
    "near-duplicates": queries.near_duplicate_groups,
    "repeats": queries.repeated_passages,
    "fingerprints": queries.document_fingerprints,
    "leaks": queries.benchmark_leaks,
    "secrets": queries.secret_spans,
    "pseudonyms": queries.pseudonymised_texts,
    "mix": queries.curriculum_mix,
    "shards": queries.shuffled_shards,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a folder of corpus tables and write its result as Parquet to a new folder."""
    jobs_help = "\n".join(f"  {name:17}{job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        "martwright.llm",
        description=main.__doc__,
        epilog=jobs_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("corpus_folder")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.job), args.corpus_folder).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

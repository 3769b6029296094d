"""Command-line entry points for the file-to-file jobs.

Run with ``spark-submit -m``-style launchers or plainly::

    python -m kinword.cli word-count INPUT OUTPUT
    python -m kinword.cli word-count-space INPUT OUTPUT
    python -m kinword.cli word-count-per-input INPUT OUTPUT
    python -m kinword.cli friend-recommendations INPUT OUTPUT [--k 10]
    python -m kinword.cli friend-recommendations-quarantined INPUT OUTPUT QUARANTINE
    python -m kinword.cli saved-recommendations OUTPUT [USER ...]

INPUT is a text file, folder or glob. Word-count outputs must not exist yet;
recommendation outputs are replaced. A failure exits with a non-zero status.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from kinword.plans import graph, words


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kinword")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("word-count", "word-count-space", "word-count-per-input"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
    p = sub.add_parser("friend-recommendations")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--k", type=int, default=10)
    p = sub.add_parser("friend-recommendations-quarantined")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("quarantine")
    p.add_argument("--k", type=int, default=10)
    p = sub.add_parser("saved-recommendations")
    p.add_argument("saved")
    p.add_argument("users", nargs="*", type=int, default=graph.LOOKUP_USER_IDS)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"kinword {args.job}").getOrCreate()
    try:
        if args.job == "word-count":
            words.run_word_count(spark, args.input, args.output)
        elif args.job == "word-count-space":
            words.run_word_count_space(spark, args.input, args.output)
        elif args.job == "word-count-per-input":
            words.run_word_count_per_input(spark, args.input, args.output)
        elif args.job == "friend-recommendations":
            graph.run_friend_recommendations(spark, args.input, args.output, args.k)
        elif args.job == "saved-recommendations":
            for row in graph.find_saved_recommendations(spark, args.saved, args.users).toLocalIterator():
                print(row["line"])
        else:
            graph.run_friend_recommendations_quarantined(spark, args.input, args.output, args.quarantine, args.k)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run a named query or a batch job.

    python -m tagloom list
    python -m tagloom query related_tags_fixed_model --tables DIR --out PATH
    python -m tagloom recommend --ratings PATH --hashtags PATH --hashtag daily --out DIR
    python -m tagloom recommend-files --ratings posts.csv --tags tags.csv --media media.json --hashtag daily --out DIR
    python -m tagloom popular --tables DIR --hashtag daily
    python -m tagloom train --tables DIR --state DIR --out PATH
    python -m tagloom challenge --tables DIR --models DIR
    python -m tagloom nightly --tables DIR --out DIR

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are taken from spark-submit or
spark-defaults.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys


def _query_names() -> list[str]:
    from tagloom.plans import catalog

    return sorted(
        name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == catalog.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def run(spark, args, parser) -> None:
    """Run one command; its results are written or printed when it returns."""
    if args.command == "query":
        from tagloom.plans import catalog

        if args.name not in _query_names():
            parser.error(f"unknown query {args.name!r}; see 'python -m tagloom list'")
        getattr(catalog, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.command == "recommend":
        from tagloom.plans.recommend import run_hashtag_job

        run_hashtag_job(spark, args.ratings, args.hashtags, args.hashtag, args.out)
    elif args.command == "recommend-files":
        from tagloom.plans.recommend import run_files_job

        run_files_job(spark, args.ratings, args.tags, args.media, args.hashtag, args.out)
    elif args.command == "popular":
        from tagloom.plans import catalog

        # At most 20 rows.
        for row in catalog.popular_tags_for_hashtag(spark, args.tables, args.hashtag).collect():
            print(json.dumps(row.asDict(), ensure_ascii=False))
    elif args.command == "train":
        from tagloom.plans import catalog

        catalog.train_factor_model_resumable(spark, args.tables, args.state).write.mode("overwrite").parquet(args.out)
    elif args.command == "challenge":
        from tagloom.plans import catalog

        print(json.dumps(catalog.challenge_saved_model(spark, args.tables, args.models).first().asDict()))
    else:
        from tagloom.plans.nightly import refresh

        print(json.dumps(refresh(spark, args.tables, args.out)))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagloom", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    q = sub.add_parser("query", help="run a named query and write its result as Parquet")
    q.add_argument("name")
    q.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    q.add_argument("--out", required=True)
    r = sub.add_parser("recommend", help="related tags of one hashtag (one model fit)")
    r.add_argument("--ratings", required=True)
    r.add_argument("--hashtags", required=True)
    r.add_argument("--hashtag", default="daily")
    r.add_argument("--out", required=True)
    f = sub.add_parser("recommend-files", help="popular related tags from CSV and JSON files (one model fit)")
    for option in ("--ratings", "--tags", "--media", "--out"):
        f.add_argument(option, required=True)
    f.add_argument("--hashtag", action="append", required=True, help="may be given several times")
    p = sub.add_parser("popular", help="print the popular related tags of one hashtag, from the saved model")
    p.add_argument("--tables", required=True)
    p.add_argument("--hashtag", default="daily")
    t = sub.add_parser("train", help="train the factor model; run again with the same state folder after a stop")
    for option in ("--tables", "--state", "--out"):
        t.add_argument(option, required=True)
    c = sub.add_parser("challenge", help="retrain, and publish the new model only if it predicts better than the saved one")
    for option in ("--tables", "--models"):
        c.add_argument(option, required=True)
    n = sub.add_parser("nightly", help="load new files, retrain and republish")
    n.add_argument("--tables", required=True)
    n.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_query_names()))
        return 0

    from pyspark.sql import SparkSession

    from tagloom.session import released_work

    spark = SparkSession.builder.appName(f"tagloom-{args.command}").getOrCreate()
    with released_work(spark):
        run(spark, args, parser)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run the nightly job or one named report over a folder of landed feeds.

    python -m shopledger etl --source /data/landed --out /data/shop
    python -m shopledger report top_products_revenue --source /data/landed
"""

from __future__ import annotations

import argparse

from shopledger.plans import jobs, queries
from shopledger.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopledger")
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("etl", help="clean the feeds, publish the warehouse and write the reports")
    etl.add_argument("--source", required=True, help="folder with one parquet table per landed feed")
    etl.add_argument("--out", required=True, help="shared folder for clean tables, warehouse and reports")
    report = sub.add_parser("report", help="print one named report")
    report.add_argument("name")
    report.add_argument("--source", required=True)
    report.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "etl":
        jobs.full_etl_run(spark, args.source, args.out).show(truncate=False)
    else:
        getattr(queries, args.name)(spark, args.source).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()

"""Command line: ``python -m paddock <command> ...``.

Commands:

* ``ingest PAGES_ROOT OUT_ROOT [--format parquet|csv|both]`` - ingest the
  extracted pages table under PAGES_ROOT into event tables under OUT_ROOT
  (``both`` writes OUT_ROOT/parquet and OUT_ROOT/csv) and print the
  per-document report.
* ``stream LANDING OUT_ROOT [--pattern GLOB]`` - ingest page files arriving in
  LANDING incrementally, until caught up.
* ``export TABLES_ROOT OUT_ROOT [--format parquet|csv|arrow]`` - copy the
  stored tables as partitioned files, or the standings view as Arrow IPC.
* ``view TABLES_ROOT NAME [--years Y ...] [--competitions C ...]`` - show a
  named view.

The session comes from ``spark-submit`` settings; ``spark.checkpoint.dir``
must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse

from paddock.config import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("ingest")
    p.add_argument("pages_root")
    p.add_argument("out_root")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "both"])
    p = sub.add_parser("stream")
    p.add_argument("landing")
    p.add_argument("out_root")
    p.add_argument("--pattern", default=None)
    p = sub.add_parser("export")
    p.add_argument("tables_root")
    p.add_argument("out_root")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "arrow"])
    p = sub.add_parser("view")
    p.add_argument("tables_root")
    p.add_argument("name")
    p.add_argument("--years", type=int, nargs="*", default=None)
    p.add_argument("--competitions", nargs="*", default=None)
    args = parser.parse_args(argv)

    spark = build_session(f"paddock-{args.command}")
    if args.command == "ingest":
        from paddock.ingest import ingest_pages, read_pages

        formats = ["parquet", "csv"] if args.format == "both" else args.format
        ingest_pages(spark, read_pages(spark, args.pages_root), args.out_root, formats).show(1000, False)
    elif args.command == "stream":
        from paddock.streaming import current_report, start_ingest_stream

        query = start_ingest_stream(spark, args.landing, args.out_root, f"{args.out_root}/_stream_checkpoint",
                                    file_pattern=args.pattern)
        query.awaitTermination()
        current_report(spark, args.out_root).show(1000, False)
    elif args.command == "export":
        if args.format == "arrow":
            from paddock.sinks import export_arrow
            from paddock.sources import Source

            export_arrow(Source(spark, args.tables_root).view("overall_standings"), args.out_root).show(1000, False)
        else:
            from paddock.sinks import write_event_tables

            write_event_tables(spark, args.tables_root, args.out_root, args.format).show(1000, False)
    else:
        from paddock.sources import Source

        Source(spark, args.tables_root, args.years, args.competitions).view(args.name).show(100, False)


if __name__ == "__main__":
    main()

"""Runs one stage of the housing data flow from the command line.

    python -m rentgrid import --rent-lookup FILE --income-lookup FILE --income FILE \
        --incidents DIR --listings DIR --out DIR [--format json] [--option KEY=VALUE ...]
    python -m rentgrid build [files and options as for import] --tables DIR --out ZONE
    python -m rentgrid consolidate --tables DIR --out ZONE [--audit AUDIT] [--table NAME]
    python -m rentgrid report --zone ZONE --out REPORTS
    python -m rentgrid train --zone ZONE --model MODEL
    python -m rentgrid score --model MODEL --source-format kafka --source TOPIC \
        --sink-format kafka --sink OUT_TOPIC --quarantine DIR --checkpoint DIR \
        [--source-option kafka.bootstrap.servers=HOST:PORT ...] \
        [--sink-option kafka.bootstrap.servers=HOST:PORT ...] [--quarantine-option KEY=VALUE ...]
    python -m rentgrid hours --model MODEL --source TOPIC --sink OUT_TOPIC --checkpoint DIR [options as for score]
    python -m rentgrid unique --source TOPIC --sink OUT_TOPIC --checkpoint DIR [options as for score]

Each stage reads what the previous one wrote, so each can be rerun alone.
"""

from __future__ import annotations

import argparse

from rentgrid.session import build_session
from rentgrid.streaming.io import Topic


def _options(pairs):
    return dict(p.split("=", 1) for p in pairs or [])


def scoring_topics(args: argparse.Namespace) -> list[Topic]:
    """Source, sink and, for scoring, quarantine, each with its own connector options."""
    given = vars(args)
    return [Topic(given[f"{side}_format"], given[side], _options(given[f"{side}_option"]))
            for side in ("source", "sink", "quarantine") if side in given]


def arguments(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="rentgrid")
    sub = parser.add_subparsers(dest="stage", required=True)
    for stage, places in (("import", ("--out",)), ("build", ("--tables", "--out"))):
        i = sub.add_parser(stage)
        for name in ("--rent-lookup", "--income-lookup", "--income", "--incidents", "--listings", *places):
            i.add_argument(name, required=True)
        i.add_argument("--format", default="json", help="json, parquet or the name of a document store's connector")
        i.add_argument("--option", action="append", help="key=value for reading lookups and income, repeatable")
    c = sub.add_parser("consolidate")
    c.add_argument("--tables", required=True)
    c.add_argument("--out", required=True)
    c.add_argument("--audit")
    c.add_argument("--table", help="catalog table that is to read the new zone")
    r = sub.add_parser("report")
    r.add_argument("--zone", required=True)
    r.add_argument("--out", required=True)
    t = sub.add_parser("train")
    t.add_argument("--zone", required=True)
    t.add_argument("--model", required=True)
    for stage, sides in (("score", ("source", "sink", "quarantine")), ("hours", ("source", "sink")),
                         ("unique", ("source", "sink"))):
        s = sub.add_parser(stage)
        if stage != "unique":
            s.add_argument("--model", required=True)
        s.add_argument("--checkpoint", required=True)
        for side in sides:
            s.add_argument(f"--{side}", required=True)
            s.add_argument(f"--{side}-format", default="parquet" if side == "quarantine" else "kafka")
            s.add_argument(f"--{side}-option", action="append", help=f"connector option key=value of the {side}, repeatable")
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = arguments(argv)
    spark = build_session(f"rentgrid-{args.stage}")
    if args.stage in ("import", "build"):
        from rentgrid.plans.consolidation import zone_from_raw_files
        from rentgrid.sources.ingest import import_tables
        collections = {"rent_lookup": args.rent_lookup, "income_lookup": args.income_lookup, "income_opendata": args.income}
        files = (collections, args.incidents, args.listings)
        if args.stage == "import":
            import_tables(spark, args.out, *files, args.format, _options(args.option))
        else:
            zone_from_raw_files(spark, *files, args.tables, args.out, args.format, _options(args.option)).show(truncate=False)
    elif args.stage == "consolidate":
        from rentgrid.plans.consolidation import run_consolidation
        run_consolidation(spark, args.tables, args.out, args.audit, args.table).show(truncate=False)
    elif args.stage == "report":
        from rentgrid.plans.reports import run_reports
        run_reports(spark, args.zone, args.out).show(50, truncate=False)
    elif args.stage == "train":
        from rentgrid.plans.training import run_training
        run_training(spark, args.zone, args.model).show(truncate=False)
    elif args.stage == "hours":
        from rentgrid.streaming.hours import run_hourly_predictions
        source, sink = scoring_topics(args)
        run_hourly_predictions(spark, source, args.model, sink, args.checkpoint).awaitTermination()
    elif args.stage == "unique":
        from rentgrid.streaming.repeats import run_unique_offers
        run_unique_offers(spark, *scoring_topics(args), args.checkpoint).awaitTermination()
    else:
        from rentgrid.streaming.offers import run_scoring
        source, sink, quarantine = scoring_topics(args)
        query = run_scoring(spark, source, args.model, sink, quarantine, args.checkpoint)
        query.awaitTermination()


if __name__ == "__main__":
    main()

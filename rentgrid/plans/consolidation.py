"""The consolidation stage: building and writing the formatted zone.

The formatted zone holds each listing code's latest row, resolved to the
shared neighborhood id, with that neighborhood's average income, population
and yearly incident average. The listing side is shuffled once (to pick the
latest row per code); the lookups and the neighborhood profiles are small and
reach it by size-checked broadcast.

The stage refuses to write when the incident total is zero or missing, or
when the result is empty, so a bad input never replaces a good table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rentgrid.operators import incidents, listings, lookups, profile
from rentgrid.operators.joins import count_together
from rentgrid.operators.limits import preview
from rentgrid.plans.inputs import FORMATTED_SQL, Inputs
from rentgrid.session import fresh_run_dir
from rentgrid.sources.ingest import import_tables
from rentgrid.sources.sinks import replace_together, switch_table, write_parquet_replacing

AUDIT_STAGES = ["raw_listings", "latest_listings", "resolved_listings", "income_by_name",
                "income_by_id", "incidents_by_name", "incidents_by_id", "profiles", "formatted"]


class EmptyResultError(RuntimeError):
    """The consolidation produced no rows; nothing was written."""


def run_consolidation(spark: SparkSession, base: str, out: str, audit_out: str | None = None,
                      table: str | None = None) -> DataFrame:
    """Builds the formatted zone from the tables under ``base`` and writes it as Parquet to ``out``.

    Returns the row audit (stage, rows), which is also written to ``audit_out``, or else
    beside the zone. Order of work: the incident guard (fails before anything is written),
    then one pass that writes the result while observing the listing-side counts,
    then, only if the result is not empty, the replacement of the old zone.

    With ``table``, the name of a catalog table, every run writes a folder of its own under
    ``out`` and then lets the table read that one, so readers never see a change in progress.
    """
    i = Inputs(spark, base)
    # The per-name incident averages are checkpointed by Inputs, so the guard,
    # the size checks, the audit and the profile read them without rescanning.
    incidents.guarded_total(i.incidents_by_name).collect()
    # The small sides are counted in two batched jobs; the counts serve both
    # the broadcast size checks and the audit.
    counts = count_together({"rent_names": i.rent_names, "income_names": i.income_names,
                             "income_by_name": i.income_by_name, "incidents_by_name": i.incidents_by_name})
    counts.update(count_together({"income_by_id": i.income_by_id, "incidents_by_id": i.incidents_by_id}))
    counts.update(count_together({"profiles": i.profile}))

    run_id = uuid.uuid4().hex[:8]
    observed = {name: Observation(f"{name}_{run_id}") for name in
                ("raw_listings", "latest_listings", "resolved_listings", "formatted")}

    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.observe(observed[name], F.count(F.lit(1)).alias("rows"))

    raw = counted(listings.placed(i.raw_listings), "raw_listings")
    flat = listings.flatten_listings(raw, keep_snapshot=True)
    latest = counted(listings.latest_per_code(flat).drop("snapshot"), "latest_listings")
    resolved = counted(lookups.resolve(latest, "neighborhood", i.rent_names), "resolved_listings")
    formatted = counted(profile.enrich_listings(resolved, i.profile), "formatted")

    def accept() -> None:
        if not observed["formatted"].get.get("rows", 0):
            raise EmptyResultError("the formatted zone is empty; the existing table was left in place")

    written = f"{out.rstrip('/')}/{run_id}" if table else out
    replace_together(spark, {written: formatted}, accept)
    if table:
        switch_table(spark, table, written)
    counts.update({name: observed[name].get.get("rows", 0) for name in observed})
    audit = spark.createDataFrame([(s, int(counts[s])) for s in AUDIT_STAGES], "stage string, rows bigint")
    write_parquet_replacing(audit.coalesce(1), audit_out or f"{out.rstrip('/')}-audit")
    return audit


def zone_from_raw_files(spark: SparkSession, collections: dict[str, str], incidents: str, listings: str, tables: str, out: str,
                        fmt: str = "json", options: dict | None = None) -> DataFrame:
    """Imports raw files into the folder ``tables`` and consolidates them into the zone ``out``.

    The arguments are those of :func:`rentgrid.sources.ingest.import_tables`. Returns the row audit.
    Files that can't be read in full change neither the tables nor the zone."""
    import_tables(spark, tables, collections, incidents, listings, fmt, options)
    return run_consolidation(spark, tables, out)


def _count_rows(stages: dict[str, DataFrame]) -> DataFrame:
    """(stage, rows) for each named DataFrame, as one plan."""
    out = None
    for name, df in stages.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def consolidate_formatted_zone(spark: SparkSession, base: str) -> DataFrame:
    """Runs the consolidation stage into the work folder and returns the written table."""
    out = fresh_run_dir(spark, "formatted-zone")
    run_consolidation(spark, base, out)
    return spark.read.parquet(out)


CONSOLIDATE_FORMATTED_ZONE_SQL = f"WITH {FORMATTED_SQL} SELECT * FROM formatted"


def consolidation_row_audit(spark: SparkSession, base: str) -> DataFrame:
    """Row counts after each consolidation stage, as one plan."""
    i = Inputs(spark, base)
    stages = {
        "raw_listings": i.raw_listings,
        "latest_listings": i.raw_listings.select("propertyCode").distinct(),
        "resolved_listings": i.resolved_listings,
        "income_by_name": i.income_by_name,
        "income_by_id": i.income_by_id,
        "incidents_by_name": i.incidents_by_name,
        "incidents_by_id": i.incidents_by_id,
        "profiles": i.profile,
        "formatted": i.formatted,
    }
    return _count_rows({name: stages[name] for name in AUDIT_STAGES})


CONSOLIDATION_ROW_AUDIT_SQL = f"""
WITH {FORMATTED_SQL}
SELECT 'raw_listings' AS stage, (SELECT count(*) FROM listings) AS rows
UNION ALL SELECT 'latest_listings', (SELECT count(DISTINCT propertyCode) FROM listings)
UNION ALL SELECT 'resolved_listings', (SELECT count(*) FROM resolved)
UNION ALL SELECT 'income_by_name', (SELECT count(*) FROM income_by_name)
UNION ALL SELECT 'income_by_id', (SELECT count(*) FROM income_by_id)
UNION ALL SELECT 'incidents_by_name', (SELECT count(*) FROM incidents_by_name)
UNION ALL SELECT 'incidents_by_id', (SELECT count(*) FROM incidents_by_id)
UNION ALL SELECT 'profiles', (SELECT count(*) FROM profile)
UNION ALL SELECT 'formatted', (SELECT count(*) FROM formatted)"""


def preview_formatted_zone(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ``n`` formatted rows by neighborhood id, then listing code (a top-n, not a sort)."""
    return preview(Inputs(spark, base).formatted, n, ["neighborhood_id", "propertyCode"])


PREVIEW_FORMATTED_ZONE_SQL = f"""
WITH {FORMATTED_SQL}
SELECT * FROM formatted ORDER BY neighborhood_id, propertyCode LIMIT 10"""

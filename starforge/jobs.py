"""Ready-to-run jobs: each reads a delivery folder of source tables and returns a DataFrame.

A job is ``job(spark, source_dir)``. Jobs that store tables write them under a fresh folder
inside the session's checkpoint folder (``spark.checkpoint.dir``) and return the stored
rows read back. Ages and age groups use ``REPORT_DATE``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.ages import as_of_column, completed_years
from starforge.functions.buckets import age_group as age_band
from starforge.functions.buckets import runtime_category as runtime_bucket
from starforge.functions.buckets import women_led as women_led_flag
from starforge.operators import approx
from starforge.operators.impute import harmonise_by_first, marker_mode_impute
from starforge.operators.keys import assign_identity
from starforge.operators.quality import (
    foreign_key_orphans as orphans, primary_key_violations as pk_violations,
    unique_violations as uq_violations,
)
from starforge.plans import dimensions as dims
from starforge.plans import fact as facts
from starforge.plans import load, reports, staging
from starforge.plans import subscriptions as subs
from starforge.plans.catalogue import film_documents
from starforge.plans.drift import fill_audit
from starforge.plans.identity import member_identity_clusters as identity_clusters
from starforge.plans.snapshot import not_null_violations as required_violations
from starforge.plans.snapshot import snapshot_reconciliation as snapshot_gaps
from starforge.plans.warehouse import REPORT_DATE, build_star, clean_dimensions, staging_tables
from starforge.session import checkpoint_root, new_work_dir
from starforge.sources.catalog import read_sources, read_table
from starforge.sources.csv import read_csv_text
from starforge.sources.ingest import ingest_sources
from starforge.sources.jdbc import read_ranges
from starforge.sources.schemas import (
    FOREIGN_KEYS, PRIMARY_KEYS, SNAPSHOT_COLUMNS, SOURCE_SCHEMAS, UNIQUE_COLUMNS, WAREHOUSE_SCHEMAS,
)
from starforge.sources.store import TableStore
from starforge.streaming import diary as streams


def _src(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, names or None)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def new_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, label))


# Staging ------------------------------------------------------------------------------
def stage_member(spark, source_dir):
    s = _src(spark, source_dir, "members", "subscriptions", "subscription_plans")
    return staging.stage_member(s["members"], s["subscriptions"], s["subscription_plans"])


def member_plan_pick(spark, source_dir):
    s = _src(spark, source_dir, "members", "subscriptions", "subscription_plans")
    return staging.member_plan_pick(s["members"], s["subscriptions"], s["subscription_plans"])


def stage_film(spark, source_dir):
    s = _src(spark, source_dir, "films", "studios", "film_genres", "genres")
    return staging.stage_film(s["films"], s["studios"], s["film_genres"], s["genres"])


def film_genre_array(spark, source_dir):
    s = _src(spark, source_dir, "film_genres", "genres")
    return staging.film_genre_array(s["film_genres"], s["genres"])


def stage_cast(spark, source_dir):
    s = _src(spark, source_dir, "credits", "people")
    return staging.stage_cast(s["credits"], s["people"])


def rank_acting_credits(spark, source_dir):
    s = _src(spark, source_dir, "credits", "people")
    return staging.rank_acting_credits(s["credits"], s["people"])


def stage_watched(spark, source_dir):
    return staging.stage_watched(read_table(spark, source_dir, "diary_entries"))


def stage_date(spark, source_dir):
    return staging.stage_date(read_table(spark, source_dir, "watch_log"))


# Derived attributes on raw rows -------------------------------------------------------
def runtime_category(spark, source_dir):
    films = read_table(spark, source_dir, "films")
    return films.select("film_id", "runtime", runtime_bucket(F.col("runtime")).alias("runtime_category"))


def age_group(spark, source_dir, as_of: dt.date = REPORT_DATE):
    members = read_table(spark, source_dir, "members")
    return members.select("user_id", "dob", age_band(F.col("dob"), as_of_column(as_of)).alias("age_group"))


def member_age(spark, source_dir, as_of: dt.date = REPORT_DATE):
    members = read_table(spark, source_dir, "members")
    return members.select("user_id", completed_years(F.col("dob"), as_of_column(as_of)).alias("age"))


def women_led(spark, source_dir):
    cast = stage_cast(spark, source_dir)
    return cast.select("cast_id", women_led_flag(F.col("actor1_gender"), F.col("actor2_gender")).alias("women_led"))


# Cleaning operators -------------------------------------------------------------------
def impute_marker_mode_gender(spark, source_dir):
    people = read_table(spark, source_dir, "people").select("person_id", "gender")
    return marker_mode_impute(people, "gender", dims.UNKNOWN).select("person_id", "gender", "imputed")


def harmonise_gender_by_name(spark, source_dir):
    people = read_table(spark, source_dir, "people").select("person_id", "name", "gender")
    out = harmonise_by_first(people, "name", "gender", ["person_id"], exempt=[dims.UNKNOWN], changed="changed")
    return out.select("person_id", "name", "gender", "changed")


def name_gender_conflicts(spark, source_dir):
    return dims.name_gender_conflicts(stage_cast(spark, source_dir))


def cleaning_statistics(spark, source_dir):
    """One row per filled dimension column: rule, value used and gaps filled."""
    s = read_sources(spark, source_dir)
    stage = staging_tables(s)
    _, fills = clean_dimensions(stage, REPORT_DATE)
    return fill_audit(spark, fills)


# Dimensions, fact, snapshot (stored) --------------------------------------------------
def _stored_dimension(spark, source_dir, name: str) -> DataFrame:
    store = new_store(spark, name)
    stage_name, _ = load.cleaners(REPORT_DATE)[name]
    src = read_sources(spark, source_dir)
    stage = staging_tables(src)
    if stage_name == "stage_date":
        load.extend_dates(store, "stage_date", staging.observed_dates(src["watch_log"]))
    else:
        store.append_new_keys(
            stage_name, stage[stage_name], [load.WAREHOUSE_KEYS[stage_name]], unique=stage_name == "stage_watched"
        )
    load.load_dimension(store, name, REPORT_DATE)
    return store.read(name)


def dim_member(spark, source_dir):
    return _stored_dimension(spark, source_dir, "dim_member")


def dim_film(spark, source_dir):
    return _stored_dimension(spark, source_dir, "dim_film")


def dim_cast(spark, source_dir):
    return _stored_dimension(spark, source_dir, "dim_cast")


def dim_watched(spark, source_dir):
    return _stored_dimension(spark, source_dir, "dim_watched")


def dim_date(spark, source_dir):
    return _stored_dimension(spark, source_dir, "dim_date")


def fact_diary(spark, source_dir):
    src = _src(spark, source_dir, "members", "subscriptions", "subscription_plans", "diary_entries", "watch_log")
    store = new_store(spark, "fact_diary")
    store.append_new_keys(
        "stage_member",
        staging.stage_member(src["members"], src["subscriptions"], src["subscription_plans"]),
        ["user_id"],
    )
    load.extend_dates(store, "dim_date", staging.observed_dates(src["watch_log"]))
    load.load_fact(store, src["diary_entries"])
    return store.read("fact_diary")


def _loaded(spark, source_dir, label: str, export: bool = False) -> tuple[TableStore, str | None]:
    store = new_store(spark, label)
    folder = f"{store.root}/export/snapshot" if export else None
    load.full_load(store, read_sources(spark, source_dir), REPORT_DATE, folder)
    return store, folder


def snapshot(spark, source_dir):
    store, _ = _loaded(spark, source_dir, "snapshot")
    return store.read("snapshot")


def snapshot_csv_export(spark, source_dir):
    store = new_store(spark, "snapshot_csv")
    src = read_sources(spark, source_dir)
    load.full_load(store, src, REPORT_DATE)
    folder = load.export_snapshot(store, f"{store.root}/export/snapshot")
    return read_csv_text(spark, folder, [c for c, _ in SNAPSHOT_COLUMNS])


def warehouse_full_load(spark, source_dir):
    """Stage, clean, load, derive, fact, snapshot and export; rows stored per table."""
    store, _ = _loaded(spark, source_dir, "full_load", export=True)
    counts = load.table_counts(store, load.STAGING + load.WAREHOUSE + [load.QUARANTINE])
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def row_digests(rows: DataFrame) -> DataFrame:
    """A 128-bit digest of every row, all values and gaps included: wide tables are compared by it."""
    return rows.select(F.unhex(F.md5(F.to_json(F.struct("*")))).alias("digest"))


def warehouse_rerun_unchanged(spark, source_dir):
    """Load twice over the same sources; the second run must add and change nothing."""
    store = new_store(spark, "rerun")
    src = read_sources(spark, source_dir)
    exports = f"{store.root}/export/snapshot"
    load.full_load(store, src, REPORT_DATE, export_folder=exports)
    first = {n: [b.path for b in store.batches(n)] for n in load.WAREHOUSE}
    first_counts = load.table_counts(store)
    load.full_load(store, src, REPORT_DATE, export_folder=exports)
    rows = []
    for name in load.WAREHOUSE:
        before = store.read_paths(first[name])
        after = store.read(name)
        changed = row_digests(before).exceptAll(row_digests(after)).count()
        rows.append((name, first_counts[name], after.count(), changed))
    return spark.createDataFrame(
        rows, "table_name string, rows_first bigint, rows_second bigint, rows_changed bigint"
    )


class StopDrill(RuntimeError):
    """Raised to stop a load part way in a recovery drill."""


def warehouse_resume_after_stop(spark, source_dir):
    """Stop a load after the fact step (and once inside a write), restart, count rows."""
    store = new_store(spark, "resume")
    src = read_sources(spark, source_dir)

    def stop_after_fact(step: str) -> None:
        if step == "fact_diary":
            raise StopDrill(step)

    try:
        load.full_load(store, src, REPORT_DATE, after_step=stop_after_fact)
    except StopDrill:
        pass
    # A write that fails inside its job leaves a folder without a commit marker.
    broken = store.read("fact_diary").withColumn(
        "diary_entry_id", F.raise_error(F.lit("stopped during the write")).cast("long")
    )
    try:
        store.append("snapshot", broken)
    except Exception:
        pass
    load.full_load(store, src, REPORT_DATE, export_folder=f"{store.root}/export/snapshot")
    counts = load.table_counts(store)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


def staging_tables_write(spark, source_dir):
    store = new_store(spark, "staging")
    load.write_staging(store, read_sources(spark, source_dir))
    counts = load.table_counts(store, load.STAGING)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")


# Reconciliation and required values ---------------------------------------------------
def diary_fact_reconciliation(spark, source_dir):
    src = _src(spark, source_dir, "members", "subscriptions", "subscription_plans", "diary_entries", "watch_log")
    return facts.fact_reconciliation(
        src["diary_entries"], src["members"].select("user_id"), staging.stage_date(src["watch_log"])
    )


def snapshot_reconciliation(spark, source_dir):
    star = build_star(read_sources(spark, source_dir))
    t = star.tables
    return snapshot_gaps(
        t["fact_diary"], t["dim_member"], t["dim_film"], t["dim_cast"], t["dim_watched"], t["dim_date"],
        star.hot_members, star.hot_films,
    )


def not_null_violations(spark, source_dir):
    src = read_sources(spark, source_dir)
    star = build_star(src)
    classified = facts.classify_entries(
        facts.entries_by_member(src["diary_entries"], star.hot_members),
        star.staging["stage_member"].select("user_id"), star.staging["stage_date"], star.hot_members,
    )
    return required_violations(facts.qualified_rows(classified), star.tables["snapshot"])


# Reports ------------------------------------------------------------------------------
def _snapshot_rows(spark, source_dir, viewing_flags: bool = False) -> DataFrame:
    """The snapshot; its rewatch and liked flags are only filled where a report reads them."""
    return build_star(read_sources(spark, source_dir), viewing_flags=viewing_flags).tables["snapshot"]


def diary_volume_by_month(spark, source_dir):
    return reports.diary_volume_by_month(_snapshot_rows(spark, source_dir, viewing_flags=True))


def rating_by_runtime_category(spark, source_dir):
    return reports.rating_by_runtime_category(_snapshot_rows(spark, source_dir))


def rating_by_age_group(spark, source_dir):
    return reports.rating_by_age_group(_snapshot_rows(spark, source_dir, viewing_flags=True))


def women_led_share_by_year(spark, source_dir):
    return reports.women_led_share_by_year(_snapshot_rows(spark, source_dir))


def top_films_by_entries(spark, source_dir):
    return reports.top_films_by_entries(_snapshot_rows(spark, source_dir))


def genre_popularity(spark, source_dir):
    return reports.genre_popularity(_snapshot_rows(spark, source_dir))


def studio_leaderboard(spark, source_dir):
    return reports.studio_leaderboard(_snapshot_rows(spark, source_dir))


def member_activity_summary(spark, source_dir):
    return reports.member_activity_summary(_snapshot_rows(spark, source_dir, viewing_flags=True))


def plan_engagement(spark, source_dir):
    return reports.plan_engagement(_snapshot_rows(spark, source_dir, viewing_flags=True))


def monthly_active_members(spark, source_dir):
    return reports.monthly_active_members(read_table(spark, source_dir, "diary_entries"))


def member_favourite_film(spark, source_dir):
    return reports.member_favourite_film(read_table(spark, source_dir, "diary_entries"))


def film_median_rating(spark, source_dir):
    return reports.film_median_rating(read_table(spark, source_dir, "diary_entries"))


# Approximate statistics ---------------------------------------------------------------
def approx_distinct_members_per_film(spark, source_dir):
    entries = read_table(spark, source_dir, "diary_entries")
    return approx.approx_distinct_per_group(entries, "film_id", "user_id", "members")


def approx_median_fill(spark, source_dir):
    stage = stage_film(spark, source_dir).select("film_id", "popularity")
    filled = approx.approx_median_fill(stage, "popularity")
    return filled.select("film_id", F.col("popularity").cast("double"))


# Probabilities reported by the runtime quantile job.
RUNTIME_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_runtime_quantiles(spark, source_dir):
    films = read_table(spark, source_dir, "films").where(F.col("runtime").isNotNull())
    return approx.approx_quantiles(films, "runtime", RUNTIME_QUANTILES)


# Constraint checks --------------------------------------------------------------------
def primary_key_violations(spark, source_dir):
    src = read_sources(spark, source_dir, PRIMARY_KEYS)
    return _union([pk_violations(src[t], t, list(k)) for t, k in PRIMARY_KEYS.items()])


def unique_violations(spark, source_dir):
    tables = {t for t, _ in UNIQUE_COLUMNS}
    src = read_sources(spark, source_dir, tables)
    return _union([uq_violations(src[t], t, c) for t, c in UNIQUE_COLUMNS])


def foreign_key_orphans(spark, source_dir):
    src = read_sources(spark, source_dir)
    return _union([orphans(src[c], c, col, src[p], p, k) for c, col, p, k in FOREIGN_KEYS])


def assign_identity_keys(spark, source_dir):
    subs = read_table(spark, source_dir, "subscriptions")
    return assign_identity(subs, "subscription_id")


def member_identity_clusters(spark, source_dir):
    checkpoint_root(spark)
    return identity_clusters(read_table(spark, source_dir, "members"))


def logging_delay_by_year(spark, source_dir):
    return reports.logging_delay_by_year(read_table(spark, source_dir, "diary_entries"))


def film_rating_vs_popularity(spark, source_dir):
    return reports.film_rating_vs_popularity(
        read_table(spark, source_dir, "films"),
        read_table(spark, source_dir, "diary_entries"),
        read_table(spark, source_dir, "watch_log"),
    )


def member_film_history(spark, source_dir):
    src = _src(spark, source_dir, "diary_entries", "watch_log")
    return reports.member_film_history(src["diary_entries"], src["watch_log"])


def member_retention_cohorts(spark, source_dir):
    return reports.member_retention_cohorts(read_table(spark, source_dir, "diary_entries"))


def viewing_plan_in_force(spark, source_dir):
    src = _src(spark, source_dir, "diary_entries", "subscriptions", "subscription_plans")
    return subs.viewing_plan_in_force(src["diary_entries"], src["subscriptions"], src["subscription_plans"])


def subscription_monthly_revenue(spark, source_dir):
    src = _src(spark, source_dir, "subscriptions", "subscription_plans")
    return subs.monthly_revenue(src["subscriptions"], src["subscription_plans"], REPORT_DATE)


def member_year_in_review(spark, source_dir):
    return reports.member_year_in_review(_snapshot_rows(spark, source_dir))


def film_catalogue_documents(spark, source_dir):
    """Write one JSON document per film and return them as read back."""
    documents = film_documents(read_sources(spark, source_dir))
    folder = f"{new_work_dir(spark, 'film_documents')}/documents"
    documents.write.mode("errorifexists").option("ignoreNullFields", False).json(folder)
    return spark.read.schema(documents.schema).json(folder)


def subscription_overlaps(spark, source_dir):
    src = _src(spark, source_dir, "subscriptions", "members")
    return subs.subscription_overlaps(src["subscriptions"], src["members"])


# Streams ------------------------------------------------------------------------------
def _diary_stream(spark, source_dir):
    return streams.read_stream(spark, source_dir, "diary_entries")


def diary_stream_dedupe(spark, source_dir):
    work = new_work_dir(spark, "diary_dedupe")
    streams.dedupe_diary(_diary_stream(spark, source_dir), f"{work}/table", f"{work}/progress")
    return spark.read.schema(SOURCE_SCHEMAS["diary_entries"]).parquet(f"{work}/table")


def _store_with_members_and_dates(spark, source_dir, label: str) -> TableStore:
    src = _src(spark, source_dir, "members", "subscriptions", "subscription_plans", "watch_log")
    store = new_store(spark, label)
    store.append_new_keys(
        "stage_member",
        staging.stage_member(src["members"], src["subscriptions"], src["subscription_plans"]),
        ["user_id"],
    )
    load.extend_dates(store, "dim_date", staging.observed_dates(src["watch_log"]))
    return store


def diary_stream_fact_append(spark, source_dir):
    store = _store_with_members_and_dates(spark, source_dir, "diary_stream_fact")
    streams.append_fact_stream(_diary_stream(spark, source_dir), store, f"{store.root}/progress")
    return store.read("fact_diary", WAREHOUSE_SCHEMAS["fact_diary"])


def watch_stream_date_dimension(spark, source_dir):
    store = new_store(spark, "watch_stream_dates")
    stream = streams.read_stream(spark, source_dir, "watch_log")
    streams.grow_date_dimension(stream, store, f"{store.root}/progress")
    return store.read("dim_date", WAREHOUSE_SCHEMAS["dim_date"])


def diary_stream_snapshot_append(spark, source_dir):
    store = new_store(spark, "diary_stream_snapshot")
    load.write_staging(store, read_sources(spark, source_dir))
    for name in load.DIMENSIONS:
        load.load_dimension(store, name, REPORT_DATE)
    streams.append_snapshot_stream(
        _diary_stream(spark, source_dir), store, f"{store.root}/progress", REPORT_DATE
    )
    return store.read("snapshot").select(
        "diary_entry_id", "user_id", "film_id", "date_id", "age_group", "age",
        "runtime_category", "women_led", "rating",
    )


# Source extracts ----------------------------------------------------------------------
def source_ingest_validated(spark, source_dir):
    """Validated and quarantine tables for the twelve sources; counts per table."""
    return ingest_sources(spark, source_dir, new_work_dir(spark, "ingest"))


# Key ranges per extract: one task (one database connection) each.
EXTRACT_PARTITIONS = 8


def jdbc_source_extract(spark, source_dir):
    """Copy every source table by key ranges into columnar files; return the diary copy.

    The delivery folder stands in for the operational database: each table is read as the
    union of its key-range reads, exactly as ``read_jdbc_ranges`` splits a database table.
    """
    out = new_work_dir(spark, "extract")
    for table, key in PRIMARY_KEYS.items():
        split = read_ranges(read_table(spark, source_dir, table), key[0], EXTRACT_PARTITIONS)
        split.write.mode("errorifexists").parquet(f"{out}/{table}")
    return spark.read.schema(SOURCE_SCHEMAS["diary_entries"]).parquet(f"{out}/diary_entries")

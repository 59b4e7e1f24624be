"""The user-keyed segmentation run and its building blocks as jobs.

The run cleans the raw tables, selects active users, builds four features per
user, splits users into four segments with k-means, attaches a perk to each
segment, validates the table and publishes it. Every function named after a
job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame; publishing jobs write under ``out_dir``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from wayfarer.operators import cleaning, clustering, cohort, features, profiling, quality
from wayfarer.operators.perks import assign_perks
from wayfarer.plans.common import default_run_id, materialize, resolve_out_dir
from wayfarer.sources import TravelTables, load_raw_tables, read_csv, row_counts, write_csv
from wayfarer.sources.files import without_vectors

FEATURE_SCHEMA = ("user_id bigint, total_sessions bigint, total_nights bigint, "
                  "avg_discount_rate double, total_bookings bigint")
PERKS_SCHEMA = "user_id bigint, cluster_id int, perk string"


def clean_bundle(tables: TravelTables) -> TravelTables:
    """Normalize names, drop exact duplicates and parse times in all four tables."""
    return tables.map(lambda name, df: cleaning.clean_table(df, name))


def build_user_features(tables: TravelTables, min_sessions: int = cohort.DEFAULT_MIN_SESSIONS,
                        start_date: str = cohort.DEFAULT_START_DATE) -> DataFrame:
    """User-keyed features from raw tables (cleaning included).

    The users table only supplies the set of known ids to a semi join, where
    repeated rows change nothing, so it is read for ``user_id`` alone instead
    of being deduplicated over every column.
    """
    clean = clean_bundle(tables)
    users = cleaning.normalize_columns(tables.users, "users")
    return features.user_features(users, clean.sessions, clean.flights, clean.hotels,
                                   min_sessions, start_date)


def cluster_users(features_df: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 300,
                  label_col: str = "cluster_id") -> clustering.KMeansResult:
    """k-means over every numeric feature column except ids and labels."""
    columns = clustering.numeric_feature_columns(features_df)
    return clustering.kmeans(features_df, columns, k=k, seed=seed, max_iter=max_iter, label_col=label_col)


@dataclass
class PerkRun:
    """Result of one user-keyed run."""

    run_id: str
    rows: DataFrame
    rules: list[dict]
    outputs: dict[str, str]


def run_perk_assignment(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        run_id: str | None = None, dry_run: bool = False,
                        min_sessions: int = cohort.DEFAULT_MIN_SESSIONS,
                        start_date: str = cohort.DEFAULT_START_DATE, k: int = 4, seed: int = 42,
                        fmt: str = "parquet", max_iter: int = 300) -> PerkRun:
    """Clean, select the cohort, build features, segment, attach perks, validate, publish.

    Validation runs before anything is written and raises
    ``quality.ValidationFailed`` on a broken rule. A dry run stops after
    validation and publishes nothing; its features are still stored under the checkpoint folder.
    """
    run_id = run_id or default_run_id()
    tables = load_raw_tables(spark, data_dir, fmt)
    # All that follows reads one stored copy, so published tables agree with each other.
    feats = materialize(build_user_features(tables, min_sessions, start_date), f"user-features-{run_id}")
    rules = quality.validate(feats, quality.USER_FEATURE_RULES)
    result = cluster_users(feats, k=k, seed=seed, max_iter=max_iter)
    rows = assign_perks(result.labels).select(
        "user_id", "total_sessions", "total_nights", "avg_discount_rate", "total_bookings",
        F.col("cluster_id").cast("int"), "perk")
    outputs: dict[str, str] = {}
    if not dry_run:
        root = resolve_out_dir(spark, out_dir, "perk_assignment")
        outputs = publish_perk_run(rows, root, run_id)
    return PerkRun(run_id, rows, rules, outputs)


def publish_perk_run(rows: DataFrame, root: str, run_id: str) -> dict[str, str]:
    """Write the perks table, the full feature table and the perk report."""
    outputs = {
        "perks": f"{root}/perks_{run_id}",
        "features": f"{root}/gold/users_features_{run_id}",
        "perk_distribution": f"{root}/reports/perk_distribution_{run_id}",
    }
    write_csv(rows.select("user_id", "cluster_id", "perk"), outputs["perks"])
    write_csv(without_vectors(rows), outputs["features"])
    write_csv(profiling.perk_distribution(rows), outputs["perk_distribution"])
    return outputs


# Jobs


def perk_assignment_run(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """End-to-end run; returns the published rows."""
    return run_perk_assignment(spark, data_dir, **params).rows


def perk_assignment_dry_run(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The run's rows after validation, with nothing written."""
    params["dry_run"] = True
    return run_perk_assignment(spark, data_dir, **params).rows


def perks_export(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Publish ``perks_<run_id>`` and return it read back."""
    run = run_perk_assignment(spark, data_dir, **params)
    return read_csv(spark, run.outputs["perks"], _schema(spark, PERKS_SCHEMA))


def features_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    run_id: str | None = None, min_sessions: int = cohort.DEFAULT_MIN_SESSIONS,
                    start_date: str = cohort.DEFAULT_START_DATE, fmt: str = "parquet") -> DataFrame:
    """Publish the feature rows as ``gold/users_features_<run_id>`` and read them back."""
    run_id = run_id or default_run_id()
    feats = build_user_features(load_raw_tables(spark, data_dir, fmt), min_sessions, start_date)
    path = f"{resolve_out_dir(spark, out_dir, 'perk_assignment')}/gold/users_features_{run_id}"
    write_csv(without_vectors(feats), path)
    return read_csv(spark, path, _schema(spark, FEATURE_SCHEMA))


def _schema(spark: SparkSession, ddl: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(ddl)


def user_features(spark: SparkSession, data_dir: str, min_sessions: int = cohort.DEFAULT_MIN_SESSIONS,
                  start_date: str = cohort.DEFAULT_START_DATE, fmt: str = "parquet") -> DataFrame:
    """User-keyed features of the active users."""
    return build_user_features(load_raw_tables(spark, data_dir, fmt), min_sessions, start_date)


def user_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 42,
                  max_iter: int = 300, fmt: str = "parquet") -> DataFrame:
    """``(user_id, cluster_id)`` from k-means on the unscaled user-keyed features."""
    feats = materialize(user_features(spark, data_dir, fmt=fmt), "user-features")
    return cluster_users(feats, k=k, seed=seed, max_iter=max_iter).labels.select(
        "user_id", F.col("cluster_id").cast("int"))


def feature_validation_gate(spark: SparkSession, data_dir: str, raise_on_failure: bool = False,
                            **params) -> DataFrame:
    """The six published-feature rules as rows; optionally raise when one fails."""
    feats = user_features(spark, data_dir, **params)
    if raise_on_failure:
        quality.validate(feats, quality.USER_FEATURE_RULES)
    return quality.check_rules(feats, quality.USER_FEATURE_RULES)


def feature_contract_split(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           run_id: str | None = None, **params) -> DataFrame:
    """Split feature rows by the row contract; write valid and rejected rows apart."""
    run_id = run_id or default_run_id()
    split = materialize(quality.feature_contract_split(user_features(spark, data_dir, **params)),
                        f"feature-contract-{run_id}")
    root = resolve_out_dir(spark, out_dir, "feature_contract")
    split.where("valid").drop("reasons").write.mode("overwrite").parquet(f"{root}/valid_{run_id}")
    split.where("not valid").write.mode("overwrite").parquet(f"{root}/rejected_{run_id}")
    return split


def clean_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 run_id: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the four cleaned tables; report rows kept and unreadable times per table.

    Counts are observed while each table is written, so every table is read
    and deduplicated once.
    """
    run_id = run_id or default_run_id()
    root = resolve_out_dir(spark, out_dir, "clean_tables")
    raw = load_raw_tables(spark, data_dir, fmt, declared=False)
    report = []
    for name, df in raw.items():
        deduped = cleaning.dedupe_rows(cleaning.normalize_columns(df, name))
        times = cleaning.TIME_COLUMNS.get(name, ())
        observation = Observation(f"clean_{name}_{run_id}")
        observed = deduped.observe(observation, F.count(F.lit(1)).alias("rows"),
                                   cleaning.bad_time_count(deduped, times).alias("bad_times"))
        cleaning.coerce_times(observed, times).write.mode("overwrite").parquet(f"{root}/{name}_clean_{run_id}")
        metrics = observation.get
        report.append((name, int(metrics["rows"]), int(metrics["bad_times"] or 0)))
    return spark.createDataFrame(report, "table_name string, rows bigint, bad_times bigint")


def raw_bundle_load(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load the four tables under their declared schemas; report rows read."""
    return row_counts(load_raw_tables(spark, data_dir, fmt))


def stage_row_counts(spark: SparkSession, data_dir: str, min_sessions: int = cohort.DEFAULT_MIN_SESSIONS,
                     start_date: str = cohort.DEFAULT_START_DATE, fmt: str = "parquet") -> DataFrame:
    """Rows at each stage: loaded, cleaned, cohort users, cohort sessions, feature rows.

    All session rows are summed from per-user counts, those without a user
    included: the sessions are deduplicated once, and the heavy agency account
    never lands on one task.
    """
    raw = load_raw_tables(spark, data_dir, fmt)
    clean = raw.map(lambda name, df: cleaning.dedupe_rows(df))
    loaded = row_counts(raw).select(F.concat(F.col("table_name"), F.lit("_loaded")).alias("stage"), "rows")
    others = {name: df for name, df in clean.items() if name != "sessions"}
    cleaned = row_counts(others).select(F.concat(F.col("table_name"), F.lit("_clean")).alias("stage"), "rows")
    counts = cohort.session_counts(clean.sessions, start_date, unknown_user=True)
    listed = raw.users.select("user_id").distinct().withColumn("listed", F.lit(True))
    member = F.col("listed").isNotNull() & cohort.qualifies(min_sessions)
    totals = counts.join(listed, "user_id", "left").agg(
        F.sum("session_rows").alias("sessions_clean"), F.count_if(member).alias("cohort_users"),
        F.sum(F.when(member, F.col("session_rows"))).alias("cohort_sessions"), F.count_if(member).alias("feature_rows"))
    summed = totals.select(F.inline(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.coalesce(F.col(stage), F.lit(0)).cast("bigint").alias("rows"))
        for stage in totals.columns])))
    return loaded.unionByName(cleaned).unionByName(summed)

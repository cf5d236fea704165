"""Retrain on feature drift in live requests and deploy only models that pass the release gate."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    sequence,
    signum,
    sort_array,
    sqrt,
    to_date,
    unix_date,
    when,
)

from tillroll.ml import splits, versions
from tillroll.ml.fitting import NoTrainingRows
from tillroll.ml.recipes import LIGHT_FOREST, Recipe
from tillroll.ml.scaling import FeatureScaler
from tillroll.ml.training import train_single
from tillroll.operators import drift, gates
from tillroll.operators.copies import deduplicate_by_key
from tillroll.sources import files, requests, run_records, tables
from tillroll.sources.batches import BatchTable, KeyedTable
from tillroll.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    METRICS,
    STRING,
    schema_of,
)
from tillroll.sources.workspace import materialize, resolve_output_folder
from tillroll.streaming.runner import AVAILABLE_NOW, Pace, for_each_batch, read_stream

# A feature has drifted when its window mean differs from the training mean by more than both
# MAX_MEAN_SHIFT training standard deviations and MAX_STANDARD_ERRORS standard errors (to rule out
# sampling noise). Values are clipped to CLIP_DEVIATIONS standard deviations so that a few outliers,
# such as amounts sent in pence, do not trigger a false alarm.
WINDOW_DAYS = 7
MAX_MEAN_SHIFT = 0.25
MAX_STANDARD_ERRORS = 4.0
CLIP_DEVIATIONS = 4.0

# Values are summed in narrow log-scale bands so they can be clipped using any later model's scaler.
BANDS_PER_DOUBLING = 8

# Possible review decisions.
STEADY = "steady"
NO_NEW_DATA = "no_new_data"
REFUSED = "refused"
REPLACED = "replaced"

_EPOCH = date(1970, 1, 1)
_BAND_KEY = ("request_day", "slot", "band")
_DAILY_SUMS_SCHEMA = schema_of(
    request_day=DATE, slot=INT, band=INT, n_requests=BIGINT, value_sum=DOUBLE
)
_REVIEWS_SCHEMA = schema_of(
    review_no=BIGINT,
    last_day=DATE,
    n_requests=BIGINT,
    largest_shift=DOUBLE,
    drifted_features=STRING,
    decision=STRING,
    **dict.fromkeys(METRICS, DOUBLE),
    failed_checks=STRING,
    deployed_version=BIGINT,
    trained_on=STRING,
)


class Drift(NamedTuple):
    """Drift statistics for the request window ending on ``last_day``, relative to the training data."""

    last_day: date | None = None
    n_requests: int = 0
    largest_shift: float | None = None
    drifted_features: str = ""


def compute_daily_sums(accepted_df: DataFrame) -> DataFrame:
    """Return the count and sum of request values per day, feature slot and log-scale band."""
    band = signum("value") * ceil(BANDS_PER_DOUBLING * log2(F.abs("value") + 1))
    return (
        drift.explode_request_features(
            accepted_df, to_date("received_at").alias("request_day")
        )
        .withColumn("band", band.cast("int"))
        .groupBy(*_BAND_KEY)
        .agg(count("*").alias("n_requests"), F.sum("value").alias("value_sum"))
    )


def compute_window_drifts(
    sums_df: DataFrame, scaler: FeatureScaler, updated_days: list[date]
) -> list[Drift]:
    """Return drift statistics, in date order, for each window that contains an updated day.

    Only windows that end on a day with requests are included.
    """
    end_epoch_days = {
        (day - _EPOCH).days + offset
        for day in updated_days
        for offset in range(WINDOW_DAYS)
    }
    day = col("request_day")
    n_requests = col("n_requests")
    scaled = drift.mean_shift(col("value_sum") / n_requests)
    clipped = least(greatest(scaled, lit(-CLIP_DEVIATIONS)), lit(CLIP_DEVIATIONS))
    shifts_df = (
        sums_df.withColumn("last_day", explode(sequence(day, day + (WINDOW_DAYS - 1))))
        .filter(unix_date("last_day").isin(end_epoch_days))
        .join(broadcast(scaler.table(sums_df.sparkSession)), "slot")
        .groupBy("last_day", "feature")
        .agg(
            F.sum(n_requests).alias("n"),
            F.abs(F.sum(clipped * n_requests) / F.sum(n_requests)).alias("shift"),
            F.max(day).alias("latest"),
        )
        .filter(col("latest") == col("last_day"))
    )
    threshold = greatest(lit(MAX_MEAN_SHIFT), MAX_STANDARD_ERRORS / sqrt("n"))
    drifted = sort_array(collect_list(when(col("shift") > threshold, col("feature"))))
    windows_df = shifts_df.groupBy("last_day").agg(
        F.max("n"), F.max("shift"), array_join(drifted, ",")
    )
    return sorted(Drift(*row) for row in windows_df.collect())


class RetrainingMonitor:
    """Checks the deployed model for drift after each batch of requests and records the decisions."""

    def __init__(
        self, spark: SparkSession, data_dir: str, out_dir: str, recipe: Recipe
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._folder = out_dir
        self._recipe = recipe
        self._sums = KeyedTable(
            spark, f"{out_dir}/daily_sums", _DAILY_SUMS_SCHEMA, _BAND_KEY
        )
        self.reviews = BatchTable(spark, f"{out_dir}/model_reviews", _REVIEWS_SCHEMA)

    def adopt(self, model_dir: str) -> None:
        """Deploy a copy of the given model as version 0, unless a version is already deployed."""
        if versions.deployed_version(self._spark, self._folder) is None:
            source_dir = versions.get_deployed_dir(self._spark, model_dir)
            table_names = ("model_inputs", "forest_trees")
            model_tables = {
                name: tables.read_table(self._spark, source_dir, name)
                for name in table_names
            }
            tables.write_tables(
                self._spark, model_tables, versions.get_version_dir(self._folder, 0)
            )
            versions.deploy(self._spark, self._folder, 0)

    def review(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's daily sums, check for drift and deploy any approved model.

        A replayed batch reuses its recorded decisions instead of recomputing them.
        """
        updates_df = materialize(batch_df)
        self._sums.write(updates_df, batch_id)
        if not self.reviews.has_batch(batch_id):
            updated_days = updates_df.agg(collect_set("request_day")).first()[0]
            rows = [
                list(map(row.get, _REVIEWS_SCHEMA.names))
                for row in self._decide(updated_days, batch_id)
            ]
            self.reviews.write(
                tables.create_literal_df(self._spark, rows, _REVIEWS_SCHEMA), batch_id
            )
        for review_row in self.reviews.read_batch(batch_id).collect():
            if review_row.decision == REPLACED:
                versions.deploy(self._spark, self._folder, review_row.deployed_version)

    def _decide(
        self, updated_days: list[date], batch_id: int
    ) -> Iterator[dict[str, object]]:
        """Yield one review per window, each using the model version selected by the previous review."""
        spark = self._spark
        sums_df = self._sums.read(before=batch_id + 1)
        version = versions.deployed_version(spark, self._folder)
        last_signature = self._trained_on(batch_id - 1) if batch_id else None

        def compute_drifts_for_version(version: int) -> list[Drift]:
            scaler = FeatureScaler.load(
                spark, versions.get_version_dir(self._folder, version)
            )
            return compute_window_drifts(sums_df, scaler, updated_days) or [Drift()]

        window_drifts = compute_drifts_for_version(version)
        for i in range(len(window_drifts)):
            window_drift = window_drifts[i]
            outcome = {"decision": STEADY}
            if window_drift.drifted_features:
                # Training is deterministic, so retrain only if the customer data has changed.
                signature = files.get_path_signature(
                    spark, tables.find_customers_path(spark, self._data_dir)
                )
                outcome = {"decision": NO_NEW_DATA}
                if signature != last_signature:
                    outcome = self._challenge(batch_id + 1)
                    last_signature = signature
            if outcome["decision"] == REPLACED:
                version = batch_id + 1
                window_drifts = compute_drifts_for_version(version)
            state = {"review_no": batch_id + 1, "deployed_version": version}
            yield {
                **window_drift._asdict(),
                **outcome,
                **state,
                "trained_on": last_signature,
            }

    def _trained_on(self, batch_id: int) -> str | None:
        return (
            self.reviews.read_batch(batch_id)
            .orderBy(desc("last_day"))
            .first()
            .trained_on
        )

    def _challenge(self, version: int) -> dict[str, object]:
        version_dir = versions.get_version_dir(self._folder, version)
        valid_df = splits.select_valid_customers(
            tables.read_customers(self._spark, self._data_dir)
        )
        try:
            train_single(
                self._recipe,
                materialize(splits.with_stratified_split(valid_df)),
                version_dir,
            )
        except NoTrainingRows:
            return {"decision": NO_NEW_DATA}

        run_df = run_records.parse_metrics(
            run_records.read_run(self._spark, version_dir)
        )
        gate_result = gates.release_verdicts(run_df).first()
        metrics = run_df.select(*METRICS).first().asDict()
        outcome = {**metrics, "failed_checks": gate_result.failed_checks}
        return {**outcome, "decision": REPLACED if gate_result.approved else REFUSED}


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    recipe: Recipe = LIGHT_FOREST,
) -> DataFrame:
    """Monitor live requests, retrain on drift, and deploy the new model if it passes the release gate.

    Returns ``model_reviews``, with one row for each seven-day window affected by a batch: the drift
    statistics, the decision, the new model's metrics and the resulting deployed version. Scoring
    jobs that use the output directory as their model directory serve that version.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    requests_df = read_stream(spark, data_dir, "score_requests", pace)
    monitor = RetrainingMonitor(spark, data_dir, output_dir, recipe)
    monitor.adopt(model_dir or data_dir)

    accepted_df = deduplicate_by_key(
        requests.get_accepted_requests(requests_df), "request_id"
    )
    for_each_batch(
        compute_daily_sums(accepted_df),
        monitor.review,
        output_dir,
        "model_reviews",
        pace,
    )
    return monitor.reviews.read().drop("trained_on")

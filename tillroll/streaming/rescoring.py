"""Incrementally update every customer's features and predicted spend from the live feed.

The extracts are read once, and lines are never reread after their batch: everything later batches
need is stored as aggregates. A customer's purchase history depends on other customers only through
two global thresholds, the outlier cutoff and the median amount. Each batch therefore reaggregates
only customers with a new line, or with a line whose amount was crossed by either threshold. Recency
and scores depend on all customers, so they are recomputed from the per-customer history rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tillroll.concurrency import run_concurrently
from tillroll.functions.numeric import any_of, double_lit
from tillroll.functions.segments import recommendation_columns
from tillroll.ml.serving import SpendModel
from tillroll.operators import cleaning, features, purchase_tallies
from tillroll.operators.copies import deduplicate_by_key
from tillroll.operators.quantiles import collect_quantile
from tillroll.sources import files
from tillroll.sources.batches import (
    INITIAL_BATCH_ID,
    KeyedTable,
    SnapshotTable,
    SortedLog,
    customer_bucket,
    is_in_customer_buckets,
)
from tillroll.sources.schemas import (
    BIGINT,
    BOOLEAN,
    CUSTOMER_FEATURES_SCHEMA,
    DOUBLE,
    INT,
    INVOICE_LINES_SCHEMA,
    LABEL,
    PURCHASE_HISTORY_SCHEMA,
    STRING,
    schema_of,
)
from tillroll.sources.tables import read_extracts
from tillroll.sources.workspace import (
    materialize,
    generate_temp_path,
    resolve_output_folder,
)
from tillroll.streaming.runner import Pace, for_each_batch, read_stream

# Every batch rescores all customers, so a backlog is best processed in a single batch.
LARGE_BATCHES = Pace(files_per_batch=1_000_000)

_AMOUNT_COUNTS_SCHEMA = schema_of(amount=DOUBLE, at_home=BOOLEAN, n_lines=BIGINT)
_CUSTOMER_AMOUNTS_SCHEMA = schema_of(amount=DOUBLE, customer_id=BIGINT)
_ITEM_MINIMUMS_SCHEMA = schema_of(*purchase_tallies.ITEM_MINIMUMS_SCHEMA, bucket=INT)
_PURCHASE_AGGREGATES_SCHEMA = schema_of(
    *purchase_tallies.PURCHASE_AGGREGATES_SCHEMA, bucket=INT
)
_SCORES_SCHEMA = schema_of(
    *CUSTOMER_FEATURES_SCHEMA, predicted_spend=DOUBLE, segment=STRING, action=STRING
)


class Thresholds(NamedTuple):
    """The outlier cutoff and median clean amount; each is None if there are no lines to fit on."""

    cutoff: float | None
    median: float | None

    @classmethod
    def of(cls, counts_df: DataFrame) -> Thresholds:
        """Compute both thresholds from the counts of valid lines per amount and market."""
        amount, weight = col("amount"), col("n_lines")
        cutoff = collect_quantile(counts_df, amount, cleaning.OUTLIER_QUANTILE, weight)
        clean_df = counts_df.filter(col("at_home") & (amount <= double_lit(cutoff)))
        return cls(cutoff, collect_quantile(clean_df, amount, 0.5, weight))


class CustomerScores:
    """Persisted customer features and scores, plus the state needed for incremental updates."""

    def __init__(self, spark: SparkSession, model: SpendModel, folder: str) -> None:
        self._spark, self._model = spark, model
        self._thresholds_dir = f"{folder}/amount_thresholds"
        self._amounts = SnapshotTable(
            spark, f"{folder}/amount_tally", _AMOUNT_COUNTS_SCHEMA
        )
        self._buyers = SortedLog(
            spark,
            f"{folder}/buyers_by_amount",
            _CUSTOMER_AMOUNTS_SCHEMA,
            _CUSTOMER_AMOUNTS_SCHEMA.names,
        )
        self._cheapest = SortedLog(
            spark, f"{folder}/cheapest_items", _ITEM_MINIMUMS_SCHEMA, ["bucket", "item"]
        )
        self._purchases = SortedLog(
            spark,
            f"{folder}/purchases",
            _PURCHASE_AGGREGATES_SCHEMA,
            ["bucket", "amount"],
        )
        # Stage the current batch's deltas once, since several downstream steps read them.
        self._cheaper = SnapshotTable(
            spark,
            generate_temp_path(spark),
            schema_of(*_ITEM_MINIMUMS_SCHEMA, was=DOUBLE),
        )
        self._added = SnapshotTable(
            spark, generate_temp_path(spark), _PURCHASE_AGGREGATES_SCHEMA
        )
        self._histories = KeyedTable(
            spark,
            f"{folder}/purchase_history",
            PURCHASE_HISTORY_SCHEMA,
            ["customer_id"],
        )
        self.table = SnapshotTable(
            spark, f"{folder}/live_customer_scores", _SCORES_SCHEMA
        )

    def start(self, data_dir: str) -> None:
        """Bootstrap the aggregates from the extracts, unless a previous run already did."""
        if self._thresholds(INITIAL_BATCH_ID) is None:
            self._add(read_extracts(self._spark, data_dir), INITIAL_BATCH_ID)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of lines into the state from previous batches and rescore customers."""
        lines_df = materialize(batch_df)
        self._add(lines_df, batch_id)
        has_histories = self._histories.has_batch(batch_id - 1)
        self.score(
            batch_id, self._affected(lines_df, batch_id) if has_histories else None
        )

    def score(self, batch_id: int, affected_df: DataFrame | None = None) -> None:
        """Rebuild the affected customers' histories (all by default), then score all customers."""
        aggregates_df = self._purchases.read(before=batch_id + 1)
        if affected_df is not None:
            aggregates_df = aggregates_df.filter(
                is_in_customer_buckets(affected_df)
            ).join(affected_df, "customer_id", "semi")
        history_df = purchase_tallies.build_history_from_aggregates(
            aggregates_df, *self._thresholds(batch_id)
        )
        if affected_df is not None:
            # Write a tombstone (a row of nulls) for customers with no remaining clean lines.
            history_df = affected_df.join(history_df, "customer_id", "left")
        self._histories.write(history_df, batch_id)

        current_df = self._histories.read(before=batch_id + 1).filter(
            isnotnull("n_lines")
        )
        scored_df = self._model.predict(
            features.features_from_history(materialize(current_df))
        )
        self.table.write(
            scored_df.select("*", *recommendation_columns(col("predicted"))), batch_id
        )

    def _add(self, lines_df: DataFrame, batch_id: int) -> None:
        """Update all aggregates. The thresholds are written last and act as the commit marker."""
        sales_df = cleaning.get_market_sales(lines_df)
        thresholds, _ = run_concurrently(
            self._spark,
            lambda: self._add_amounts(lines_df, batch_id),
            lambda: self._add_purchases(sales_df, batch_id),
        )
        files.write_json(
            self._spark, thresholds, f"{self._thresholds_dir}/{batch_id}.json"
        )

    def _add_amounts(self, lines_df: DataFrame, batch_id: int) -> Thresholds:
        in_market = cleaning.is_in_market().alias("at_home")
        new_counts_df = cleaning.get_valid_lines(lines_df).select(
            "amount", in_market, lit(1).alias("n_lines")
        )
        grouped = (
            self._amounts.read(before=batch_id)
            .unionByName(new_counts_df)
            .groupBy("amount", "at_home")
        )
        counts_df = grouped.agg(F.sum("n_lines").alias("n_lines"))
        return Thresholds.of(self._amounts.write(counts_df, batch_id))

    def _add_purchases(self, sales_df: DataFrame, batch_id: int) -> None:
        bucket_filter = (
            lit(False)
            if batch_id == INITIAL_BATCH_ID
            else is_in_customer_buckets(sales_df)
        )
        previous_minimums_df = self._cheapest.read(before=batch_id).filter(
            bucket_filter
        )
        new_minimums_df = self._cheaper.write(
            purchase_tallies.find_new_item_minimums(sales_df, previous_minimums_df),
            batch_id,
        )
        new_aggregates_df = self._added.write(
            purchase_tallies.aggregate_purchases(sales_df, new_minimums_df), batch_id
        )
        run_concurrently(
            self._spark,
            lambda: self._cheapest.write(new_minimums_df, batch_id, presorted=True),
            lambda: self._purchases.write(new_aggregates_df, batch_id, presorted=True),
            lambda: self._buyers.write(new_aggregates_df, batch_id),
        )

    def _thresholds(self, batch_id: int) -> Thresholds | None:
        stored_values = files.read_json(
            self._spark, f"{self._thresholds_dir}/{batch_id}.json"
        )
        return stored_values and Thresholds(*stored_values)

    def _affected(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the IDs of customers whose history may have changed in this batch."""
        threshold_pairs = zip(
            self._thresholds(batch_id - 1), self._thresholds(batch_id)
        )
        crossed_ranges = (
            sorted([old or 0.0, new or 0.0])
            for old, new in threshold_pairs
            if old != new
        )
        in_crossed_range = any_of(
            [lit(False), *(col("amount").between(*bounds) for bounds in crossed_ranges)]
        )
        reclassified_df = (
            self._buyers.read(before=batch_id)
            .filter(in_crossed_range)
            .select("customer_id")
        )
        batch_customers_df = cleaning.get_market_sales(lines_df).select("customer_id")
        return materialize(batch_customers_df.union(reclassified_df).distinct())


def stream_rescore_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    pace: Pace = LARGE_BATCHES,
) -> DataFrame:
    """Maintain customer features and predictions to match a full rebuild from extracts and feed.

    Updates ``live_customer_scores`` and returns its main columns. The extracts are read only on
    the first run for an output folder, so later changes to them are ignored.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    scores = CustomerScores(
        spark, SpendModel.load(spark, model_dir or data_dir), output_dir
    )
    valid_df = cleaning.get_valid_lines(
        read_stream(spark, data_dir, "invoice_feed", pace)
    )
    messages_df = deduplicate_by_key(
        valid_df.select("message_id", *INVOICE_LINES_SCHEMA.names), "message_id"
    )

    scores.start(data_dir)
    for_each_batch(messages_df, scores.update, output_dir, "live_customer_scores", pace)
    if not scores.table.batch_ids():
        scores.score(INITIAL_BATCH_ID)
    return scores.table.read().select(
        "customer_id",
        LABEL,
        "days_since_last_purchase",
        "m_score",
        "predicted_spend",
        "segment",
    )

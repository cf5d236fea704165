"""Customer totals, updated incrementally by merging each new extract."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from tillroll.operators.cleaning import get_market_sales
from tillroll.sources import files
from tillroll.sources.batches import BatchTable, KeyedTable
from tillroll.sources.schemas import BIGINT, DOUBLE, TIMESTAMP_NTZ, STRING, schema_of
from tillroll.sources.tables import EXTRACTS, read_table
from tillroll.sources.workspace import resolve_output_folder

_TOTALS_SCHEMA = schema_of(
    customer_id=BIGINT,
    n_lines=BIGINT,
    total_spend=DOUBLE,
    n_invoices=BIGINT,
    first_purchase=TIMESTAMP_NTZ,
    last_purchase=TIMESTAMP_NTZ,
)


class CustomerTotals:
    """Persisted totals of valid home-market invoice lines, updated one extract at a time.

    A merge upserts only the affected customers and does not reread earlier extracts. It commits
    once their rows are fully written, so an interrupted merge leaves the previous totals intact.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._log = f"{base_dir}/merged_extracts"
        self._invoices = BatchTable(
            spark,
            f"{base_dir}/invoice_totals",
            schema_of(*_TOTALS_SCHEMA, invoice=STRING),
        )
        self._customers = KeyedTable(
            spark,
            f"{base_dir}/customer_totals",
            schema_of(*_TOTALS_SCHEMA, first_merge=BIGINT, last_merge=BIGINT),
            keys=["customer_id"],
        )

    def merged_extracts(self) -> list[str]:
        """Return the names of the extracts included in the totals, in merge order."""
        log_paths = (
            f"{self._log}/{batch_id}.json" for batch_id in self._customers.batch_ids()
        )
        return [files.read_json(self._spark, path) for path in log_paths]

    def merge(self, extract_name: str, extract_df: DataFrame) -> None:
        """Merge an extract into the totals, unless one with the same name was already merged."""
        merged_names = self.merged_extracts()
        if extract_name in merged_names:
            return
        batch_id = len(merged_names)
        files.write_json(self._spark, extract_name, f"{self._log}/{batch_id}.json")

        invoices_df = self._invoices.write(
            self._invoice_totals(extract_df, batch_id), batch_id
        )
        increments_df = invoices_df.drop("invoice").withColumns(
            {"first_merge": lit(batch_id), "last_merge": lit(batch_id)}
        )
        affected_keys_df = invoices_df.select("customer_id").distinct()
        combined_df = increments_df.unionByName(
            self._customers.read(before=batch_id, among=affected_keys_df)
        )
        self._customers.write(
            combined_df.groupBy("customer_id").agg(*_totals_aggregates()), batch_id
        )

    def read(self) -> DataFrame:
        """Return the totals, with each customer's ``change`` type from the latest merge."""
        latest_batch_id = len(self._customers.batch_ids()) - 1
        change_type = (
            when(col("first_merge") == latest_batch_id, "inserted")
            .when(col("last_merge") == latest_batch_id, "updated")
            .otherwise("unchanged")
        )
        return self._customers.read().select(
            *_TOTALS_SCHEMA.names, change_type.alias("change")
        )

    def _invoice_totals(self, extract_df: DataFrame, batch_id: int) -> DataFrame:
        """Aggregate an extract by invoice; ``n_invoices`` is 1 for previously unseen invoices."""
        key_cols = ["customer_id", "invoice"]
        seen_invoices_df = self._invoices.read(before=batch_id).filter(
            col("n_invoices") == 1
        )
        invoices_df = (
            get_market_sales(extract_df)
            .groupBy(*key_cols)
            .agg(
                count("*").alias("n_lines"),
                F.sum("amount").alias("total_spend"),
                F.min("invoice_date").alias("first_purchase"),
                F.max("invoice_date").alias("last_purchase"),
            )
            .join(
                seen_invoices_df.select(*key_cols, lit(True).alias("counted")),
                key_cols,
                "left",
            )
        )
        is_new = isnotnull("invoice") & isnull("counted")
        return invoices_df.withColumn("n_invoices", is_new.cast("bigint"))


def _totals_aggregates() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in ("n_lines", "total_spend", "n_invoices")),
        *(F.min(name).alias(name) for name in ("first_purchase", "first_merge")),
        *(F.max(name).alias(name) for name in ("last_purchase", "last_merge")),
    ]


def merge_customer_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: Iterable[str] = ("y1", "y2", "y2"),
) -> DataFrame:
    """Merge extracts into the stored customer totals without a full rebuild.

    ``deliveries`` lists the extracts in arrival order. Merges are idempotent: an extract is skipped
    if it is redelivered, as the second is by default, or was merged by an earlier run.
    """
    totals = CustomerTotals(spark, resolve_output_folder(spark, out_dir))
    for extract_name in (EXTRACTS[delivery] for delivery in deliveries):
        totals.merge(extract_name, read_table(spark, data_dir, extract_name))
    return totals.read()

"""Batch scoring of requests and customers, and validation of the deployed model.

The model is loaded from ``model_dir``, which defaults to the input directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tillroll.concurrency import run_concurrently
from tillroll.functions.numeric import RANKING_DECIMALS, all_finite, round_money
from tillroll.functions.segments import recommendation_columns, get_segment_name
from tillroll.ml.artifacts import confirmed_predictions
from tillroll.ml.scaling import FeatureScaler
from tillroll.ml.serving import SpendModel, impurity_importance
from tillroll.ml.versions import get_deployed_dir
from tillroll.operators import drift, quality
from tillroll.operators.copies import deduplicate_by_key
from tillroll.operators.features import customer_features
from tillroll.plans.cleaning import read_clean_extracts
from tillroll.sources import requests
from tillroll.sources.schemas import LABEL
from tillroll.sources.tables import read_customers, read_table, write_table
from tillroll.sources.workspace import materialize, resolve_output_folder

SMOKE_SAMPLE_SIZE = 100
UNSCORED_LIST = "Unscored"


def score_requests(
    requests_df: DataFrame, model: SpendModel, *extra_cols: str
) -> DataFrame:
    """Validate and deduplicate requests, adding spend, segment and action to the accepted ones."""
    feature_names = model.scaling.features
    parsed_df = requests.validate_requests(requests_df, len(feature_names))
    deduped_df = deduplicate_by_key(
        parsed_df.select("request_id", *extra_cols, "status", "features"), "request_id"
    )
    scored_df = model.predict(requests.with_named_features(deduped_df, feature_names))
    return scored_df.select(
        "request_id", *extra_cols, "status", *recommendation_columns(col("predicted"))
    )


def score_requests_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score the logged JSON requests, returning predicted spend, segment and action.

    Writes the ``responses.json`` directory, and ``rejected_requests`` with each rejection status.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    model = SpendModel.load(spark, model_dir or data_dir)
    requests_df = read_table(spark, data_dir, "score_requests")
    scored_df = materialize(score_requests(requests_df, model, "accept_type"))

    is_accepted = requests.is_accepted()
    response_cols = ("predicted_spend", "segment", "action")
    responses_df = scored_df.filter(is_accepted).select(
        "request_id", "accept_type", struct(*response_cols).alias("response")
    )
    run_concurrently(
        spark,
        lambda: responses_df.write.mode("overwrite").json(
            f"{output_dir}/responses.json"
        ),
        lambda: write_table(
            scored_df.filter(~is_accepted).drop(*response_cols),
            output_dir,
            "rejected_requests",
        ),
    )
    response = when(is_accepted, to_json(struct(*response_cols))).alias("response")
    return scored_df.select(
        "request_id", "status", *response_cols, response, "accept_type"
    )


def parse_score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse each request's feature array into named columns, or report its rejection reason.

    Writes ``parsed_requests``, partitioned by status. Partitions other than 'ok' quarantine the
    rejected requests and retain their original bodies.
    """
    parsed_df = requests.parse_requests(read_table(spark, data_dir, "score_requests"))
    rejected_body = when(~requests.is_accepted(), col("request_body")).alias(
        "request_body"
    )
    deduped_df = deduplicate_by_key(
        parsed_df.select("request_id", "status", rejected_body, "features"),
        "request_id",
    )
    features_df = requests.with_named_features(deduped_df)
    written_df = write_table(
        features_df,
        resolve_output_folder(spark, out_dir),
        "parsed_requests",
        ["status"],
    )
    return written_df.drop("request_body")


def score_customer_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the predicted spend, segment and action for every customer in a feature table.

    Writes and returns ``customer_scores``.
    """
    scored_df = SpendModel.load(spark, model_dir or data_dir).predict(
        read_customers(spark, data_dir)
    )
    output_df = scored_df.select(
        "customer_id",
        isnotnull("predicted").alias("scored"),
        *recommendation_columns(col("predicted")),
    )
    return write_table(
        output_df, resolve_output_folder(spark, out_dir), "customer_scores"
    )


def explain_customer_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute feature contributions to predicted log spend for customers with complete features.

    Returns one row per customer and feature, with ``reason_rank`` 1 for the largest absolute
    contribution; ties go to the lower feature index. Requires no shuffle.
    """
    model = SpendModel.load(spark, model_dir or data_dir)
    feature_names = model.scaling.features
    explained_df = model.explain(
        read_customers(spark, data_dir).filter(all_finite(feature_names))
    )

    def build_reason_struct(contribution: Column, feature_index: Column) -> Column:
        sort_key = (-F.abs(contribution)).alias("weakness")
        return struct(
            sort_key, feature_index.alias("slot"), contribution.alias("contribution")
        )

    rounded_contributions = transform(
        "contributions", lambda x: F.round(x, RANKING_DECIMALS)
    )
    ranked_reasons = posexplode(
        sort_array(transform(rounded_contributions, build_reason_struct))
    ).alias("at", "reason")
    feature_values = array(*(col(name).cast("double") for name in feature_names))
    feature_index = col("reason.slot")
    return explained_df.select("*", ranked_reasons).select(
        "customer_id",
        lit(feature_names)[feature_index].alias("feature"),
        feature_values[feature_index].alias("raw_value"),
        "reason.contribution",
        "base_log",
        "predicted_log",
        (col("at") + 1).alias("reason_rank"),
    )


def campaign_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Build one marketing list per predicted segment from raw invoice lines.

    Writes ``campaign_lists``, with one partition per segment and one for unscored customers.
    """
    customers_df, model = run_concurrently(
        spark,
        lambda: customer_features(read_clean_extracts(spark, data_dir)),
        lambda: SpendModel.load(spark, model_dir or data_dir),
    )
    scored_df = model.predict(customers_df).select(
        "customer_id",
        LABEL,
        *recommendation_columns(col("predicted")),
        get_segment_name(round_money(LABEL)).alias("actual_segment"),
    )
    campaign_df = scored_df.withColumn("list", coalesce("segment", lit(UNSCORED_LIST)))
    written_df = write_table(
        campaign_df, resolve_output_folder(spark, out_dir), "campaign_lists", ["list"]
    )
    return written_df.drop("list")


def check_deployed_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Validate the model's prediction range and goodness of fit on labelled customers.

    Fails if two independently loaded copies of the model predict differently for any customer.
    """
    load_model = partial(
        SpendModel.load, spark, get_deployed_dir(spark, model_dir or data_dir)
    )
    first_model, second_model = run_concurrently(spark, load_model, load_model)
    scored_df = confirmed_predictions(
        first_model, second_model, read_customers(spark, data_dir)
    )
    return quality.check_predictions(scored_df)


def smoke_score_sample(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score the first 100 customers with complete features and flag plausible predictions."""
    model = SpendModel.load(spark, model_dir or data_dir)
    complete_df = read_customers(spark, data_dir).filter(
        all_finite(model.scaling.features)
    )
    sample_df = complete_df.orderBy("customer_id").limit(SMOKE_SAMPLE_SIZE)
    return model.predict(sample_df).select(
        "customer_id",
        row_number().over(Window.orderBy("customer_id")).alias("sample_no"),
        "predicted",
        get_segment_name(col("predicted")).alias("segment"),
        quality.is_plausible().alias("plausible"),
    )


def deployed_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the deployed forest's features by the reduction in squared error from their splits."""
    deployed_dir = get_deployed_dir(spark, data_dir)
    trees_df = read_table(spark, deployed_dir, "forest_trees")
    return impurity_importance(trees_df, FeatureScaler.load(spark, deployed_dir))


def request_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure feature drift between the logged requests and the model's training data."""
    scaler = FeatureScaler.load(spark, model_dir or data_dir)
    requests_df = read_table(spark, data_dir, "score_requests")
    accepted_df = requests.get_accepted_requests(requests_df, len(scaler.inputs)).drop(
        "received_at"
    )
    deduped_df = materialize(
        deduplicate_by_key(accepted_df, "request_id").select("features")
    )
    return drift.compute_overall_drift(deduped_df, scaler.table(spark))

"""Predict the approval probability of affiliate orders, used to value orders that are still open."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    log2,
    lower,
    struct,
    try_divide,
    when,
)

from tidemark.functions.clock import DateLike, as_date, time_literal
from tidemark.functions.columns import case_when
from tidemark.models.rates import RateModel, fit_rate_model, log_loss
from tidemark.operators.joins import join_summary
from tidemark.operators.payouts import newest_records, normalize_records
from tidemark.session import cached
from tidemark.warehouse import Warehouse

_LABELS = {"approved": 1, "rejected": 0}


def labelled_orders(records: DataFrame, split_date: DateLike) -> DataFrame:
    """Return each order's ``label``, ``split`` ('train', 'test' or 'open') and model features.

    The payout columns are deliberately excluded because they would leak the label.
    """
    input_columns = ("order_time", "advertiser", "sale_amount", "status")
    orders = newest_records(normalize_records(records), input_columns).filter(
        isnotnull("order_time")
    )
    label = case_when(lower("status"), _LABELS)
    is_before_split = col("order_time") < time_literal(as_date(split_date))
    split = (
        when(label.isNull(), "open").when(is_before_split, "train").otherwise("test")
    )
    # Bucket amounts on a log2 scale; non-positive amounts fall into the null bucket.
    amount_band = floor(log2("sale_amount")).alias("amount_band")
    return orders.select(
        "id", split.alias("split"), label.alias("label"), "advertiser", amount_band
    )


def predict_approvals(
    records: DataFrame, warehouse: Warehouse, split_date: DateLike
) -> DataFrame:
    """Train on the approved and rejected orders placed before ``split_date``, and score every order.

    Writes the model, the predictions and a report comparing the test log loss with a per-advertiser
    approval rate baseline. Returns the predictions.
    """
    model_table = warehouse.table("models/approval")
    predictions_table = warehouse.table("approval_chances")
    with cached(labelled_orders(records, split_date)) as orders:
        train = orders.filter(col("split") == "train")
        fit_rate_model(train, ["advertiser", "amount_band"], "label", lit(1)).save(
            model_table
        )
        predictions_table.overwrite(
            RateModel.load(model_table).predict(orders, "p_approved")
        )
    predictions = predictions_table.read()
    warehouse.table("reports/approval_model").overwrite(
        _compute_test_losses(predictions)
    )
    return predictions.select("id", "split", "label", "p_approved")


def _compute_test_losses(predictions: DataFrame) -> DataFrame:
    # Wrap the join key in a struct to make the join null-safe.
    predictions = predictions.withColumn("_name", struct("advertiser"))
    train, test = (
        predictions.filter(col("split") == split) for split in ("train", "test")
    )
    baseline_rates = train.groupBy("_name").agg(
        ((F.sum("label") + 1) / (count("*") + 2)).alias("_rate")
    )
    probabilities = {
        "model_log_loss": "p_approved",
        "baseline_log_loss": coalesce("_rate", lit(0.5)),
    }
    mean_losses = [
        try_divide(log_loss(probability, "label", lit(1)), count("*")).alias(name)
        for name, probability in probabilities.items()
    ]
    return join_summary(test, baseline_rates, ["_name"], "left").agg(
        count("*").alias("orders"), *mean_losses
    )

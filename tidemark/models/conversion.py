"""Predict conversion rates by campaign, zone and country, for bidding when click data is sparse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide

from tidemark.functions.clock import DateLike, date_literal
from tidemark.functions.columns import total
from tidemark.models.rates import RateModel, fit_rate_model, log_loss
from tidemark.operators.ads import PLACEMENT_KEY, dated_ad_rows, metric_sums
from tidemark.operators.joins import join_summary
from tidemark.session import cached
from tidemark.warehouse import Warehouse

_OUTCOME_COLUMNS = ("clicks", "conversions")
# Prior weight, in clicks, used to smooth the campaign baseline towards the overall rate.
_BASELINE_CLICKS = 20


def predict_conversion_rates(
    ad_rows: DataFrame, warehouse: Warehouse, split_date: DateLike
) -> DataFrame:
    """Train on the days before ``split_date`` and score the placements seen on or after it.

    Writes the model, the predictions and a report comparing the log loss with two baselines: the
    overall rate and the smoothed per-campaign rate. Returns the predictions.
    """
    is_valid = (col("clicks") > 0) & col("conversions").between(0, col("clicks"))
    is_past = (col("report_date") < date_literal(split_date)).alias("_is_past")
    valid_rows = dated_ad_rows(ad_rows).filter(is_valid)
    model_table = warehouse.table("models/conversion")
    predictions_table = warehouse.table("conversion_rates")
    with cached(
        valid_rows.groupBy(is_past, *PLACEMENT_KEY).agg(*metric_sums(_OUTCOME_COLUMNS))
    ) as placements:
        train = placements.filter("_is_past")
        test = placements.filter(~col("_is_past")).drop("_is_past")
        fit_rate_model(
            train, ["geo", "campaign", "zone"], "conversions", "clicks"
        ).save(model_table)
        predictions_table.overwrite(
            RateModel.load(model_table).predict(test, "predicted_rate")
        )
        warehouse.table("reports/conversion_model").overwrite(
            _compute_losses(predictions_table.read(), train)
        )
    return predictions_table.read()


def _compute_losses(predictions: DataFrame, train: DataFrame) -> DataFrame:
    clicks, conversions = map(total, _OUTCOME_COLUMNS)
    overall_rate = lit(train.agg(try_divide(conversions, clicks)).first()[0]).cast(
        "double"
    )
    smoothed_rate = (conversions + overall_rate * _BASELINE_CLICKS) / (
        clicks + _BASELINE_CLICKS
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("campaign").alias("_name")
    campaign_rates = train.groupBy(join_key).agg(smoothed_rate.alias("_campaign_rate"))
    rates = {
        "model_loss": col("predicted_rate"),
        "overall_rate_loss": overall_rate,
        "campaign_rate_loss": coalesce("_campaign_rate", overall_rate),
    }
    return join_summary(
        predictions.select("*", join_key), campaign_rates, ["_name"], "left"
    ).agg(
        *(
            log_loss(rate, "conversions", "clicks").alias(name)
            for name, rate in rates.items()
        )
    )

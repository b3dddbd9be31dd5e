"""Predict the probability that a purchase is paid or refunded from features available at checkout.

The model is a logistic regression on the size of the purchase and the target encodings of its buyer,
producer, product and subsidiary. The encodings are joined in as lookup tables, so the model has only
a few coefficients regardless of the number of buyers.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.feeds import EXTRA_INFO, ITEM, PURCHASE, REFUNDED, Bronze
from tallylake.functions import money
from tallylake.functions.draws import DeterministicRandom
from tallylake.functions.logic import all_not_null, any_row_matches
from tallylake.functions.purchases import has_status, is_paid
from tallylake.operators.joins import lookup
from tallylake.plans.silver import with_item, with_subsidiary
from tallylake.sources.scratch import materialize

_NUMERIC_FEATURES = ("purchase_total_value", "purchase_value", "item_quantity")
_CATEGORICAL_FEATURES = ("buyer_id", "producer_id", "product_id", "subsidiary")
_FOLDS = 5
# Target encodings are smoothed towards the base rate by adding this many average purchases as a prior.
_PRIOR_PURCHASES = 20
_RIDGE_PENALTY = 1e-3


def build_checkouts(bronze: Bronze) -> DataFrame:
    """Return one row per dated purchase with its checkout features and whether it was ever `paid` or `refunded`.

    When versions disagree, the minimum value is used. Choosing by arrival time would leak a purchase's
    later history into its features.
    """

    def min_aggs(*columns: str) -> list[Column]:
        return [F.min(name).alias(name) for name in columns]

    purchases = (
        bronze.purchases.groupBy(*PURCHASE.key)
        .agg(
            *min_aggs(
                "order_date",
                "buyer_id",
                "producer_id",
                "purchase_total_value",
                *ITEM.key,
            ),
            any_row_matches(is_paid()).alias("paid"),
            any_row_matches(has_status(REFUNDED)).alias("refunded"),
        )
        .where(all_not_null(*PURCHASE.key, "order_date"))
    )
    extra_info = bronze.extra_info.groupBy(*EXTRA_INFO.key).agg(*min_aggs("subsidiary"))
    items = bronze.items.groupBy(*ITEM.key).agg(
        *min_aggs("product_id", "item_quantity", "purchase_value")
    )
    return with_item(with_subsidiary(purchases, extra_info), items)


def predict_outcome(purchases: DataFrame, outcome: str, cutoff_date: date) -> DataFrame:
    """Train on orders before `cutoff_date` and score those on or after it.

    `outcome` names a boolean column of `build_checkouts`. Returns the key, outcome and `probability` of
    each scored purchase.
    """
    before_cutoff = F.col("order_date") < cutoff_date
    return score_outcome(
        purchases, outcome, learned=before_cutoff, scored=~before_cutoff
    )


def score_outcome(
    purchases: DataFrame, outcome: str, learned: Column, scored: Column
) -> DataFrame:
    """Like `predict_outcome`, but train on the rows matching `learned` and score those matching `scored`."""
    examples = materialize(
        purchases.select(
            *PURCHASE.key,
            outcome,
            *_CATEGORICAL_FEATURES,
            *(
                money.finite_or_null(F.log(name)).alias(name)
                for name in _NUMERIC_FEATURES
            ),
            scored.alias("scored"),
            F.when(learned, F.col(outcome).cast("double")).alias("label"),
            F.when(
                learned,
                DeterministicRandom(0, PURCHASE.key).integer("fold", 0, _FOLDS - 1),
            )
            .otherwise(_FOLDS)
            .alias("fold"),
        )
    )
    is_training = F.col("label").isNotNull()
    means = (
        examples.where(is_training)
        .agg(*(F.avg(name).alias(name) for name in ("label", *_NUMERIC_FEATURES)))
        .first()
    )
    if means["label"] in (None, 0.0, 1.0):
        constant = F.lit(0.5 if means["label"] is None else means["label"])
        return examples.where("scored").select(
            *PURCHASE.key, outcome, constant.alias("probability")
        )

    enriched = examples
    for column in _CATEGORICAL_FEATURES:
        enriched = lookup(
            enriched,
            _out_of_fold_target_encoding(
                examples.where(is_training), column, means["label"]
            ),
            [column],
        )
    features = [F.col(name) - F.lit(means[name]) for name in _NUMERIC_FEATURES]
    features += [F.get(f"{column}_record", "fold") for column in _CATEGORICAL_FEATURES]
    vector = F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in features))
    encoded = materialize(
        enriched.select(
            *PURCHASE.key, outcome, "scored", "label", vector.alias("features")
        )
    )

    train_df = encoded.where(is_training).select(
        "label", array_to_vector("features").alias("features")
    )
    model = LogisticRegression(regParam=_RIDGE_PENALTY, family="binomial").fit(train_df)
    terms = (
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    probability = 1 / (1 + F.exp(-(sum(terms) + model.intercept)))
    return encoded.where("scored").select(
        *PURCHASE.key, outcome, F.round(probability, 6).alias("probability")
    )


def _out_of_fold_target_encoding(
    train_df: DataFrame, column: str, base_rate: float
) -> DataFrame:
    """Return each category's smoothed outcome rate minus the base rate, as an array indexed by fold.

    Each entry excludes its own fold to prevent target leakage. The last entry uses all folds and
    applies to the rows to be scored.
    """
    encodings = []
    for fold in range(_FOLDS + 1):
        residual = F.when(F.col("fold") != fold, F.col("label") - base_rate)
        encodings.append(F.sum(residual) / (F.count(residual) + _PRIOR_PURCHASES))
    return train_df.groupBy(column).agg(F.array(*encodings).alias(f"{column}_record"))

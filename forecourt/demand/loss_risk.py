"""Spark ML logistic regression for the probability that a booking is cancelled or a no-show.

The model uses only features available at booking time. Categorical features are hashed, so unseen and
null values need no special handling and the model size is independent of the data.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.demand.outcomes import FINISHED_OUTCOMES, LOST_OUTCOMES, OPEN
from forecourt.functions.columns import alias_columns
from forecourt.functions.numbers import clip_lower, zero_if_null, safe_divide, total
from forecourt.operators.reshape import union_all
from forecourt.sources.folders import Folder, staged
from forecourt.sources.readers import create_literal_df

NUM_HASH_FEATURES = 2**14
VERSION_PREFIX = "version-"

# Precision of the Gaussian prior on each weight (L2 regularization). Shrinks rare plans and branches to the mean.
PRIOR_PRECISION = 10.0


def add_loss_label(reservations: DataFrame) -> DataFrame:
    """Return finished and open reservations with a ``lost`` label, which is null for open reservations."""
    outcome = F.col("outcome")
    eligible = reservations.filter(
        F.isnotnull("handover_date") & outcome.isin(*FINISHED_OUTCOMES, OPEN)
    )
    return eligible.withColumn(
        "lost", F.when(outcome != OPEN, outcome.isin(*LOST_OUTCOMES))
    )


def train_model(bookings: DataFrame, cutoff: date) -> LogisticRegressionModel:
    """Fit the model on finished bookings with a handover date before `cutoff`.

    Bookings with identical features and label are aggregated into one weighted row, so iteration cost scales
    with the number of distinct combinations rather than bookings. One lost and one served pseudo-observation
    with null features are added, so an empty or single-class history still yields finite coefficients.
    """
    history = bookings.filter(F.isnotnull("lost") & (F.col("handover_date") < cutoff))
    weighted_examples = history.groupBy(
        *alias_columns(**_feature_columns(), label=F.col("lost").cast("double"))
    ).count()
    pseudo_observations = create_literal_df(
        bookings.sparkSession,
        [{"label": 0, "count": 1}, {"label": 1, "count": 1}],
        "label double, count bigint",
    )
    # Sort to make the gradient summation order, and hence the floating-point weights, deterministic.
    training_df = staged(
        union_all([weighted_examples, pseudo_observations]).orderBy(
            *weighted_examples.columns
        )
    )
    num_observations = training_df.agg(F.sum("count")).first()[0]
    estimator = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_PRECISION / num_observations,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    return estimator.fit(_hash_features(training_df))


def save_model(model: LogisticRegressionModel, folder: Folder) -> str:
    """Save the model as a new version under `folder` and return its path."""
    path = (folder / f"{VERSION_PREFIX}{folder.next_number(VERSION_PREFIX)}").path
    model.save(path)
    return path


def score(bookings: DataFrame, model_path: str) -> DataFrame:
    """Predict each booking's ``risk`` using the saved model."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(
        _hash_features(
            bookings.select(
                "reservation_id", "lost", *alias_columns(**_feature_columns())
            )
        )
    )
    return scored.select(
        "reservation_id",
        "lost",
        F.round(vector_to_array("probability")[1], 6).alias("risk"),
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error (Brier score) for bookings with a known outcome.

    Scores are binned to 0.0001, so the unpartitioned window processes at most 10,001 rows.
    """
    lost = F.col("lost")
    score_bins = (
        scores.filter(lost.isNotNull())
        .groupBy(F.round("risk", 4).alias("step"))
        .agg(
            *alias_columns(
                lost=F.count_if(lost),
                served=F.count_if(~lost),
                squared_error=F.sum(F.pow(F.col("risk") - lost.cast("double"), 2)),
            )
        )
    )
    served_below = F.sum("served").over(Window.orderBy("step")) - F.col("served") / 2
    booking_count = total(F.col("lost") + F.col("served"))
    return score_bins.withColumn("pairs_won", F.col("lost") * served_below).agg(
        *alias_columns(
            reservations=booking_count,
            lost=total("lost"),
            auc=safe_divide(
                F.sum("pairs_won"), F.sum("lost").cast("double") * F.sum("served")
            ),
            mean_squared_error=safe_divide(F.sum("squared_error"), booking_count),
        )
    )


def _feature_columns() -> dict[str, Column]:
    """Return feature expressions by name. Numeric columns are used as is; strings are treated as categorical."""
    lead_days = F.datediff("handover_date", F.col("booked_at").cast("date"))
    # Centred on 14 days, which is also the value imputed for a missing lead time.
    log_lead = F.when(lead_days.isNotNull(), F.log((clip_lower(lead_days, 0) + 1) / 15))
    return {
        "log_lead": zero_if_null(log_lead),
        "prepaid": F.col("prepaid").cast("string"),
        "one_way": (F.col("branch_id") != F.col("return_branch_id")).cast("string"),
        "branch": F.col("branch_id").cast("string"),
        "rate_plan": F.col("rate_plan"),
    }


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(_feature_columns()),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    ).transform(df)

"""Logistic regression for binary classification."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lanemart.errors import ConvergenceError
from lanemart.operators.frames import union_all

# Each training iteration transfers one value per bucket. Allow several buckets per distinct value.
CATEGORY_BUCKETS = 1 << 15


def train_classifier(
    train_df: DataFrame,
    models_dir: str,
    outcome: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    prior_precision: float = 1.0,
    category_buckets: int = CATEGORY_BUCKETS,
    tolerance: float = 1e-4,
    max_steps: int = 5_000,
) -> str:
    """Fit the boolean ``outcome`` on non-null ``numeric_cols`` and string ``categorical_cols``.

    The model is saved as a new version in ``models_dir``, and its path is returned.

    Each numeric feature has its own weight. Categorical features are hashed into
    ``category_buckets`` further weights, so no vocabulary is collected and null or unseen values
    need no special handling. Each weight has a Gaussian prior with precision ``prior_precision``
    (L2 regularisation), which shrinks the weights of rare values towards zero and matters less as
    data grows. Training stops when the relative change in loss falls below ``tolerance``, and
    raises `ConvergenceError` on reaching ``max_steps``. ``train_df`` is read more than once.
    """
    stages, input_cols = [], list(numeric_cols)
    if categorical_cols:
        stages.append(
            FeatureHasher(
                inputCols=categorical_cols,
                outputCol="hashed",
                numFeatures=category_buckets,
            )
        )
        input_cols.append("hashed")
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
    # Laplace smoothing: one all-zero example per class keeps the odds finite on any training set.
    smoothing_df = train_df.sparkSession.range(2, numPartitions=1).select(
        col("id").alias("label"), *(lit(0.0).alias(name) for name in numeric_cols)
    )
    labelled_df = train_df.select(
        col(outcome).cast("long").alias("label"), *numeric_cols, *categorical_cols
    )
    estimator = LogisticRegression(
        regParam=prior_precision / (train_df.count() + 2),
        standardization=False,
        tol=tolerance,
        maxIter=max_steps,
    )
    model = Pipeline(stages=[*stages, estimator]).fit(
        union_all([labelled_df, smoothing_df])
    )
    if model.stages[-1].summary.totalIterations >= max_steps:
        raise ConvergenceError(
            f"the loss for {outcome} has not settled after {max_steps} steps"
        )
    model_path = f"{models_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    model.save(model_path)
    return model_path


def with_probability(df: DataFrame, model_path: str, output_col: str) -> DataFrame:
    """Add the saved model's positive-class probability to ``df`` as ``output_col``."""
    scored = PipelineModel.load(model_path).transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )

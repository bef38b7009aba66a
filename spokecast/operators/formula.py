"""Regress one column of any table on all the others."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from spokecast.functions.columns import quoted
from spokecast.operators import recipe
from spokecast.operators.frames import drop_columns
from spokecast.operators.linear import LeastSquares
from spokecast.operators.profile import missing_cells
from spokecast.operators.regressor import Regressor


def fit_on_all_columns(
    df: DataFrame,
    outcome: str,
    ids: Sequence[str] = (),
    regressor: Regressor | None = None,
) -> PipelineModel:
    """Fit a model (least squares by default) on the complete rows, using all columns but ``ids``.

    Features follow the column order. Numeric columns are used as is, dates become days since the
    epoch, and times become their hour. Strings and booleans are dummy-encoded from the levels
    present in the complete rows, dropping the first level.
    """
    predictors = drop_columns(df, [outcome, *ids]).columns
    date_cols = [
        name for name, dtype in df.dtypes if dtype == "date" and name in predictors
    ]
    steps = [
        recipe.AssignRoles(predictors=predictors),
        recipe.DeriveColumns(
            expressions={name: f"unix_date({quoted(name)})" for name in date_cols}
        ),
        recipe.ExtractHour(in_place=True),
        recipe.InferFactors(),
        recipe.DummyEncode(in_place=True),
    ]
    estimator = (regressor or LeastSquares()).with_settings(outcome=outcome)
    complete_df = df.filter(missing_cells(df, [outcome, *predictors]) == 0)
    return recipe.build_pipeline(steps, estimator).fit(complete_df)

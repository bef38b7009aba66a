"""Feature engineering stages.

A recipe is a standard Spark ML ``Pipeline`` of these stages, and a workflow adds a regressor.

Every column is a predictor unless ``AssignRoles`` has marked it as passthrough. Stages without a
column list operate on the predictors present at that point in the pipeline. A fitted recipe is a
single projection, so it also runs on streaming DataFrames and does not need the target column.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr, hour, lit, struct
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from spokecast.functions.columns import (
    all_finite,
    quoted_col,
    finite,
    missing_to_null,
    quoted,
)
from spokecast.functions.factors import (
    as_factor,
    collapse_level,
    label_factor,
    get_factor_levels,
)
from spokecast.functions.statistics import sample_sd
from spokecast.operators.frames import drop_columns, rename_columns, require_columns
from spokecast.operators.levels import collect_levels
from spokecast.operators.stage import Setting, Stage
from spokecast.sources.tables import create_small_dataframe

PASSTHROUGH_METADATA = {"role": "carried"}
TIME_TYPES = (TimestampType, TimestampNTZType)
NOMINAL_TYPES = (StringType, BooleanType)


def predictor_fields(df: DataFrame) -> list[StructField]:
    """Return the predictor fields in schema order."""
    return [field for field in df.schema if "role" not in field.metadata]


def term_name(field: StructField) -> str:
    """Return a predictor's display name for coefficient tables."""
    return field.metadata.get("term", field.name)


def is_complete_row(df: DataFrame, names: Sequence[str]) -> Column:
    """Build a predicate that is true when all the given columns contain finite numbers.

    A factor's indicators are either all missing or all present, so only one is checked. Checking
    them all would duplicate the factor's expression in the filter once per level.
    """
    require_columns(df, names)
    schema = df.schema
    return all_finite(
        list({schema[n].metadata.get("factor", n): n for n in names}.values())
    )


def _replace(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Replace columns with already aliased expressions, preserving column order."""
    require_columns(df, columns)
    return df.select([columns.get(name, quoted(name)) for name in df.columns])


def _update_columns(
    df: DataFrame, names: Sequence[str], build_expr: Callable[[str], Column]
) -> DataFrame:
    """Replace each given column with ``build_expr(name)``, preserving its metadata."""
    require_columns(df, names)
    return _replace(
        df, {n: build_expr(n).alias(n, metadata=df.schema[n].metadata) for n in names}
    )


class _ColumnStep(Stage):
    columns = Setting(
        "columns to act on; by default, all predictors of a suitable type"
    )

    def _chosen(self, df: DataFrame, dtypes: type | tuple[type, ...]) -> list[str]:
        if self["columns"] is None:
            return [
                f.name for f in predictor_fields(df) if isinstance(f.dataType, dtypes)
            ]
        require_columns(df, self["columns"])
        return list(self["columns"])


class AssignRoles(Stage, Transformer):
    """Declare the predictors and mark all other columns, such as IDs, as passthrough."""

    predictors = Setting("the raw columns that features are made from")

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self["predictors"])
        passthrough_cols = [
            name for name in df.columns if name not in self["predictors"]
        ]
        return _replace(
            df,
            {
                n: quoted_col(n).alias(n, metadata=PASSTHROUGH_METADATA)
                for n in passthrough_cols
            },
        )


class DeriveColumns(Stage, Transformer):
    """Add or replace columns using SQL expressions, each of which can reference earlier results."""

    expressions = Setting("SQL text by column name")

    def _transform(self, df: DataFrame) -> DataFrame:
        passthrough_cols = {
            field.name for field in df.schema if "role" in field.metadata
        }
        for name, sql in self["expressions"].items():
            df = df.withColumn(name, expr(sql))
            df = df.withMetadata(
                name, PASSTHROUGH_METADATA if name in passthrough_cols else {}
            )
        return df


class RenameColumns(Stage, Transformer):
    """Rename columns, preserving their order."""

    new_names = Setting("new name by old name")

    def _transform(self, df: DataFrame) -> DataFrame:
        return rename_columns(df, self["new_names"])


class DropColumns(Stage, Transformer):
    """Drop columns."""

    columns = Setting("columns to drop")

    def _transform(self, df: DataFrame) -> DataFrame:
        return drop_columns(df, self["columns"])


class NullifyNonFinite(_ColumnStep, Transformer):
    """Replace NaN and infinite values with null."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return _update_columns(df, self._chosen(df, (FloatType, DoubleType)), finite)


class CollapseLevel(Stage, Transformer):
    """Merge a category that is too rare to model into another category."""

    column = Setting("the coded column")
    old = Setting("the code to merge away")
    new = Setting("the code that takes its rows")

    def _transform(self, df: DataFrame) -> DataFrame:
        merged = collapse_level(quoted_col(self["column"]), self["old"], self["new"])
        return _update_columns(df, [self["column"]], lambda _: merged)


class LabelFactors(Stage, Transformer):
    """Convert coded columns to factors with declared levels. Unmapped codes become null."""

    labels = Setting("for each column, its (code, label) pairs in level order")

    def _transform(self, df: DataFrame) -> DataFrame:
        return _replace(
            df, {n: label_factor(n, pairs) for n, pairs in self["labels"].items()}
        )


class ApplyFactorLevels(Stage, Model):
    """Convert columns to factors with fitted levels. Unseen values become null."""

    levels = Setting("for each column, its levels in order")

    def _transform(self, df: DataFrame) -> DataFrame:
        return _replace(
            df, {n: as_factor(n, levels) for n, levels in self["levels"].items()}
        )

    def learned(self) -> list[tuple[str, str, float]]:
        """Return each level's 1-based position as a (column, statistic, value) tuple."""
        return [
            (name, f"level {level}", float(position))
            for name, levels in self["levels"].items()
            for position, level in enumerate(levels, 1)
        ]


class InferFactors(_ColumnStep, Estimator):
    """Infer factor levels from sorted distinct values. Defaults to string and boolean columns."""

    max_levels = Setting(
        "fail beyond this many levels, as each one widens the model", 1000
    )

    def _fit(self, df: DataFrame) -> ApplyFactorLevels:
        names = self._chosen(df, NOMINAL_TYPES)
        return ApplyFactorLevels(levels=collect_levels(df, names, self["max_levels"]))


class ExtractHour(_ColumnStep, Transformer):
    """Extract the hour of each timestamp column into ``<column>_hour``, appended by default."""

    in_place = Setting("whether the hour takes the place of its time instead", False)

    def _transform(self, df: DataFrame) -> DataFrame:
        hours = {
            n: hour(quoted_col(n)).alias(f"{n}_hour")
            for n in self._chosen(df, TIME_TYPES)
        }
        return (
            _replace(df, hours) if self["in_place"] else df.select("*", *hours.values())
        )


class DummyEncode(Stage, Transformer):
    """Replace each factor with ``<column>_<level>`` indicator columns, dropping the first level.

    Spark column names are case-insensitive, and name collisions are resolved by appending
    underscores to the indicator name. Coefficient tables still show the name without the suffix.
    """

    in_place = Setting(
        "whether indicators take their factor's place instead of going last", False
    )
    keep_sole = Setting(
        "whether a factor's only level gets one, to keep others missing", False
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        levels = {f.name: get_factor_levels(f) for f in predictor_fields(df)}
        used_names = {name.lower() for name in df.columns}
        base_cols, appended_cols = [], []
        for name in df.columns:
            if levels.get(name) is None:
                base_cols.append(quoted(name))
                continue
            output_cols = base_cols if self["in_place"] else appended_cols
            for level in levels[name][1:] or (
                levels[name] if self["keep_sole"] else []
            ):
                term = unique_name = f"{name}_{level}"
                while unique_name.lower() in used_names:
                    unique_name += "_"
                used_names.add(unique_name.lower())
                indicator = (quoted_col(name) == level).cast("double")
                output_cols.append(
                    indicator.alias(
                        unique_name, metadata={"term": term, "factor": name}
                    )
                )
        return df.select(*base_cols, *appended_cols)


class Normalizer(Stage, Model):
    """Convert columns to z-scores using fitted statistics. Constant columns are only centred."""

    statistics = Setting(
        "for each column, its number of values, mean and sample deviation"
    )

    def _transform(self, df: DataFrame) -> DataFrame:
        def standardise(name: str) -> Column:
            _, mean, stddev = self["statistics"][name]
            return (finite(name) - lit(mean).cast("double")) / (stddev or 1.0)

        return _update_columns(df, list(self["statistics"]), standardise)

    def learned(self) -> list[tuple[str, str, float | None]]:
        """Return the fitted statistics as (column, statistic, value) tuples."""
        return [
            (name, statistic, value)
            for name, values in self["statistics"].items()
            for statistic, value in zip(("n", "mean", "sd"), values)
        ]


class Normalize(_ColumnStep, Estimator):
    """Compute each numeric predictor's mean and standard deviation in a single pass.

    Missing values are excluded separately for each column.
    """

    def _fit(self, df: DataFrame) -> Normalizer:
        names = self._chosen(df, NumericType)
        values = [missing_to_null(df.schema[name]).cast("double") for name in names]
        agg_exprs = [struct(count(v), avg(v), sample_sd(v)) for v in values]
        stats = df.agg(*agg_exprs).first() if names else []
        return Normalizer(
            statistics={name: list(row) for name, row in zip(names, stats)}
        )


def build_pipeline(
    stages: Sequence[Estimator | Transformer], regressor: Estimator
) -> Pipeline:
    """Build a pipeline of feature stages and a regressor, dummy-encoding any remaining factors."""
    return Pipeline(stages=[*stages, DummyEncode(), regressor])


def learned_state(spark: SparkSession, pipeline_model: PipelineModel) -> DataFrame:
    """Return a fitted pipeline's factor levels and scaling statistics, one value per row."""
    rows = [
        (type(stage).__name__, *entry)
        for stage in pipeline_model.stages
        if isinstance(stage, (ApplyFactorLevels, Normalizer))
        for entry in stage.learned()
    ]
    return create_small_dataframe(
        spark, rows, "step string, column_name string, statistic string, value double"
    )

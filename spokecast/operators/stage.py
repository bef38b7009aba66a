"""Base classes for this package's ``pyspark.ml`` stages, with keyword settings and persistence."""

import json
import time
from typing import Any, Self

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spokecast.sources.storage import children


class Setting(Param):
    """A ``Param`` that takes its name from the class attribute and stores its default value."""

    def __init__(self, doc: str, default: Any = None):
        super().__init__(Params._dummy(), "", doc)
        self.default = default

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name


class _SettingsWriter(DefaultParamsWriter):
    """Writes Spark ML's metadata file in one task, instead of one Python task per core."""

    def saveImpl(self, path: str) -> None:
        stage, spark = self.instance, self.sparkSession
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": stage.uid,
            "paramMap": stage.settings,
            "defaultParamMap": {},
        }
        metadata_df = spark.range(1, numPartitions=1).select(lit(json.dumps(metadata)))
        metadata_df.write.text(f"{path}/metadata")


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """A stage with settings passed as keywords, read as ``stage["name"]`` and saved as JSON."""

    def __init__(self, **settings: Any):
        super().__init__()
        self._setDefault(**{setting.name: setting.default for setting in self.params})
        self._set(**self._known(settings))

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)

    @property
    def settings(self) -> dict[str, Any]:
        """All setting values, keyed by name."""
        return {setting.name: self[setting.name] for setting in self.params}

    def write(self) -> DefaultParamsWriter:
        return _SettingsWriter(self)

    def with_settings(self, **settings: Any) -> Self:
        """Return a copy with the given settings overridden."""
        return self.copy()._set(**self._known(settings))

    def _known(self, settings: dict[str, Any]) -> dict[str, Any]:
        unknown = [name for name in settings if not self.hasParam(name)]
        if unknown:
            raise ValueError(f"{type(self).__name__} has no settings {unknown}")
        return settings


class _TableWriter(_SettingsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for name, table in self.instance.tables.items():
            table.write.parquet(f"{path}/tables/{name}")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> "TableModel":
        spark = self.sparkSession
        table_names = children(spark, f"{path}/tables")
        tables = {
            name: spark.read.parquet(f"{path}/tables/{name}") for name in table_names
        }
        return super().load(path).with_tables(**tables)


class TableModel(Stage, Model):
    """A model whose fitted state is a set of DataFrames, saved as Parquet with its settings."""

    tables: dict[str, DataFrame]

    def with_tables(self, **tables: DataFrame) -> Self:
        """Set the fitted state in place and return this model."""
        self.tables = tables
        return self

    def write(self) -> DefaultParamsWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _TableReader(cls)

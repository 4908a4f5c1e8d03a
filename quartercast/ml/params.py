"""Declare, set and save ``pyspark.ml`` params."""

import json
import time
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, MLWritable, MLWriter

from quartercast.sources.files import FileSystem

Settings = Mapping[str, Any]


def param(name: str, doc: str, converter: Callable = TypeConverters.identity) -> Param:
    """Create a ``Param`` for declaration in a class body."""
    return Param(Params._dummy(), name, doc, converter)


def copy_with_params(estimator: Estimator, overrides: Settings) -> Estimator:
    """Return a copy of the estimator with the given params overridden. The original is not modified."""
    return estimator.copy(
        {estimator.getParam(name): value for name, value in overrides.items()}
    )


def described(value: Any) -> Any:
    """Convert an estimator's class name and explicitly set params to comparable, JSON-serializable values."""
    if isinstance(value, Params):
        explicit_params = {
            key.name: setting
            for key, setting in value.extractParamMap().items()
            if value.isSet(key)
        }
        return {type(value).__name__: described(explicit_params)}
    if isinstance(value, Mapping):
        return {str(name): described(setting) for name, setting in value.items()}
    if isinstance(value, list | tuple):
        return list(map(described, value))
    return (
        value
        if isinstance(value, str | int | float | None)
        else getattr(value, "__name__", str(value))
    )


class ParamsPersistenceMixin(DefaultParamsReadable, MLWritable):
    """Persistence for models whose state is entirely in params. Writes Spark's format without running a job."""

    def write(self) -> MLWriter:
        return _ParamsWriter(self)


class _ParamsWriter(MLWriter):
    def __init__(self, model: Params):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        metadata = {
            "class": f"{type(self.model).__module__}.{type(self.model).__name__}",
            "timestamp": time.time_ns() // 1_000_000,
            "sparkVersion": self.sparkSession.version,
            "uid": self.model.uid,
            "paramMap": {
                key.name: value for key, value in self.model.extractParamMap().items()
            },
            "defaultParamMap": {},
        }
        FileSystem(self.sparkSession).write_line(
            f"{path}/metadata/part-00000", json.dumps(metadata)
        )

"""Persistence for trained quality and toxicity models, so later batches can be scored with the same model."""

import dataclasses
import io
from collections.abc import Iterator, Mapping
from typing import TypeVar

import numpy as np
from pyspark.sql import SparkSession

from varve.sources.storage import Storage

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write the model's arrays to a new NumPy archive on any storage accessible to Spark."""
    archive, storage = io.BytesIO(), Storage(spark)
    np.savez_compressed(archive, **dict(_flatten_model(model)))
    storage.create_bytes(storage.absolute(path), archive.getvalue())


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a `model_class` instance written by `save_model`. Pickle is disabled, so the file cannot execute code."""
    return _model_from_arrays(
        model_class,
        np.load(io.BytesIO(Storage(spark).read_bytes(path)), allow_pickle=False),
    )


def _flatten_model(model: object, prefix: str = "") -> Iterator[tuple[str, np.ndarray]]:
    for field in dataclasses.fields(model):
        name = prefix + field.name
        value = getattr(model, field.name)
        yield from (
            _flatten_model(value, f"{name}.")
            if dataclasses.is_dataclass(value)
            else [(name, value)]
        )


def _model_from_arrays(
    model_class: type[Model], arrays: Mapping[str, np.ndarray], prefix: str = ""
) -> Model:
    def load_field(field: dataclasses.Field) -> object:
        name = prefix + field.name
        return (
            _model_from_arrays(field.type, arrays, f"{name}.")
            if dataclasses.is_dataclass(field.type)
            else arrays[name][()]
        )

    return model_class(*map(load_field, dataclasses.fields(model_class)))

"""Save and load Katz models, so that a model can be trained once and reused across jobs."""

import io
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from trendlake.llm.katz import Common, KatzModel
from trendlake.llm.katz_math import Unigrams
from trendlake.llm.ngrams import Head
from trendlake.sources.storage import Storage

_TABLES = ("pairs", "contexts", "factors")

# The broadcast data is bounded in size, so it is stored in a single file.
_ARRAYS_FILE = "arrays.npz"


def _qualified_fields(component: NamedTuple) -> dict[str, object]:
    fields = component._asdict().items()
    return {
        f"{type(component).__name__}.{name}": value
        for name, value in fields
        if not isinstance(value, tuple)
    }


def _restored(
    cls: type, arrays: dict[str, np.ndarray], **overrides: object
) -> NamedTuple:
    fields = {
        name: arrays[f"{cls.__name__}.{name}"]
        for name in cls._fields
        if name not in overrides
    }
    return cls(
        **{
            name: value if value.ndim else value.item()
            for name, value in fields.items()
        },
        **overrides,
    )


def save_katz(model: KatzModel, path: str) -> None:
    """Save a model to an empty directory. It cannot be loaded until the write has completed."""
    storage = Storage(model.pairs.sparkSession, path)
    tables = model.common.value
    if storage.entries():
        raise FileExistsError(f"{path} is not empty")
    for name in _TABLES:
        if (df := getattr(model, name)) is not None:
            df.write.parquet(f"{path}/{name}")
    arrays = (
        _qualified_fields(model.head.value)
        | _qualified_fields(tables)
        | _qualified_fields(tables.unigrams)
    )
    buffer = io.BytesIO()
    np.savez_compressed(buffer, n_shards=model.n_shards, order=model.order, **arrays)
    storage.write_bytes(f"_{_ARRAYS_FILE}", buffer.getvalue())
    storage.move(f"_{_ARRAYS_FILE}", _ARRAYS_FILE)


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    """Load a model saved by `save_katz`. Its tables are read lazily from `path`, not copied."""
    storage = Storage(spark, path)
    broadcast = spark.sparkContext.broadcast
    if not storage.exists(_ARRAYS_FILE):
        raise FileNotFoundError(f"{path} holds no complete model")
    arrays = dict(np.load(io.BytesIO(storage.read_bytes(_ARRAYS_FILE))))
    return KatzModel(
        **{
            name: spark.read.parquet(f"{path}/{name}")
            for name in _TABLES
            if storage.exists(name)
        },
        n_shards=int(arrays["n_shards"]),
        order=int(arrays["order"]),
        head=broadcast(_restored(Head, arrays)),
        common=broadcast(
            _restored(Common, arrays, unigrams=_restored(Unigrams, arrays))
        ),
    )

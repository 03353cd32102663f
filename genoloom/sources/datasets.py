"""Datasets stored as packed Parquet, partitioned by chromosome, with a sidecar samples file.

The writers sort into genome order, which evaluates the input twice; checkpoint expensive inputs first.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from genoloom import storage
from genoloom.model import (
    PANEL_ORDER,
    SITE_ORDER,
    VARIANT_COLUMNS,
    VARIANT_ORDER,
    Imputed,
    Panel,
    SampleIndex,
    Study,
)
from genoloom.operators.ordering import sort_globally
from genoloom.sources.parts import PartStore
from genoloom.sources.results import read_table, write_table

SAMPLES_FILE = "_samples.parquet"

# Probabilities dominate storage and have low cardinality, which suits an entropy coder.
_PROBABILITY_CODEC = "zstd"


def write_samples(samples: SampleIndex, folder: str) -> None:
    with storage.replacing(f"{folder}/{SAMPLES_FILE}") as file:
        pq.write_table(samples.table, file)


def _write(
    df: DataFrame,
    samples: SampleIndex,
    sort_keys: Sequence[str],
    folder: str,
    codec: str | None = None,
) -> None:
    PartStore(samples.spark, folder).keep_only([])
    write_table(
        sort_globally(df, sort_keys) if sort_keys else df, folder, ["chr"], codec
    )
    write_samples(samples, folder)


def _read(spark: SparkSession, folder: str) -> tuple[DataFrame, SampleIndex]:
    """Read a dataset and its samples, whether written as one table or incrementally in parts."""
    store = PartStore(spark, folder)
    df = store.read() if store.last else read_table(spark, folder)
    with storage.open_file(f"{folder}/{SAMPLES_FILE}") as file:
        return df, SampleIndex(spark, pq.read_table(file))


def write_study(study: Study, folder: str) -> None:
    _write(
        study.packed().variants.select(*VARIANT_COLUMNS),
        study.samples,
        VARIANT_ORDER,
        folder,
    )


def read_study(spark: SparkSession, folder: str) -> Study:
    return Study(*_read(spark, folder))


def write_panel(panel: Panel, folder: str) -> None:
    _write(panel.packed().sites, panel.samples, PANEL_ORDER, folder)


def read_panel(spark: SparkSession, folder: str) -> Panel:
    return Panel(*_read(spark, folder))


def write_imputed(imputed: Imputed, folder: str, is_sorted: bool = False) -> None:
    sort_keys = () if is_sorted else SITE_ORDER
    _write(imputed.records, imputed.samples, sort_keys, folder, _PROBABILITY_CODEC)


def read_imputed(spark: SparkSession, folder: str) -> Imputed:
    return Imputed(*_read(spark, folder))

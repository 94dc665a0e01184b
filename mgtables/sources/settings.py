"""Reading per-run packaging settings from their YAML files.

Each run folder holds one small YAML file with ``datePublished``, ``run_parameter``
and an optional ``missing_files`` list; the run id is the name of the folder that
holds the file. Files are read whole by Spark and parsed in tasks (YAML has no
built-in reader). Values keep the shape the settings checks expect: a value that is
not text becomes null, so ``settings_violations`` reports it instead of the job
stopping, and a file that is not YAML gives a row with ``error`` set.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The parsing function runs inside Spark tasks and is shipped with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SETTINGS_SCHEMA = "run_id string, run_parameter string, date_published string, missing_files array<string>, error string"


def _text(value):
    return value if isinstance(value, str) else None


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import yaml

    for pdf in batches:
        rows = []
        for run_id, text in zip(pdf["run_id"], pdf["value"]):
            try:
                conf = yaml.safe_load(text)
                if not isinstance(conf, dict):
                    raise ValueError("settings are not a mapping")
            except (yaml.YAMLError, ValueError) as exc:
                rows.append((run_id, None, None, None, f"{type(exc).__name__}: {exc}"))
                continue
            listed = conf.get("missing_files")
            missing = [_text(v) for v in listed] if isinstance(listed, list) else None
            rows.append((run_id, _text(conf.get("run_parameter")), _text(conf.get("datePublished")), missing, None))
        yield pd.DataFrame(rows, columns=["run_id", "run_parameter", "date_published", "missing_files", "error"])


def read_run_settings(spark: SparkSession, paths) -> DataFrame:
    """One settings row per YAML file: ``run_id`` (its folder's name) and the three settings.

    ``paths`` are files or globs, e.g. ``<prepared>/*/ro-crate.yaml``.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.regexp_extract(F.url_decode(F.col("_metadata.file_path")), r"([^/]+)/[^/]+$", 1).alias("run_id"), "value"
    )
    return files.mapInPandas(_parse, SETTINGS_SCHEMA)

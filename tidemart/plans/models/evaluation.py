"""Shared train/test cutoff and storage for models and their evaluation reports."""

import json
import logging
from datetime import date

from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from tidemart.session import new_scratch_path
from tidemart.sinks.editions import current_edition, publish_edition
from tidemart.sinks.files import Folder

# Models are trained on data before the start of this date in shop time, and tested on data from then on.
DEFAULT_CUTOFF = date(2024, 3, 4)

_log = logging.getLogger(__name__)


def publish_model(
    spark: SparkSession,
    output_dir: str | None,
    name: str,
    report: dict,
    model: MLWritable | None = None,
) -> None:
    """Log a model's evaluation report and publish it with the trained model, if any, under `models/<name>`."""

    def write_artifacts(path: str) -> None:
        Folder(spark, path).write_text("report.json", json.dumps(report))
        if model:
            model.save(f"{path}/model")

    _log.info("%s: %s", name, report)
    publish_edition(
        spark, f"{output_dir or new_scratch_path(spark)}/models/{name}", write_artifacts
    )


def read_report(spark: SparkSession, output_dir: str, name: str) -> dict:
    """Read the evaluation report from a model's latest run."""
    version_path = current_edition(spark, f"{output_dir}/models/{name}")
    return json.loads(Folder(spark, version_path).read_text("report.json"))


def model_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the path of the model saved by the latest run."""
    return f"{current_edition(spark, f'{output_dir}/models/{name}')}/model"

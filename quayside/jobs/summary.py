"""Job summary reporting."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from quayside.sources import files

log = logging.getLogger(__name__)


def report(spark: SparkSession, output_dir: str, metrics: Mapping[str, object]) -> None:
    """Log a job's figures and keep them beside its outputs, as ``summary.json``."""
    log.info(
        "%s: %s",
        output_dir,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    files.write_text(
        spark, f"{output_dir}/summary.json", json.dumps(metrics, indent=2) + "\n"
    )

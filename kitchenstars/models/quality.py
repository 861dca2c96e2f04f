"""Write model predictions together with their evaluation metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from kitchenstars import files
from kitchenstars.workspace import save

Metrics = dict[str, float | None]

log = logging.getLogger(__name__)


def write_predictions_and_metrics(
    predictions: DataFrame, evaluate: Callable[[DataFrame], Metrics], output_dir: str
) -> DataFrame:
    """Write ``predictions`` and ``quality.json`` into a folder, and return the stored rows."""
    saved = save(predictions, f"{output_dir}/predictions")
    metrics_json = json.dumps(evaluate(saved))
    files.write_text(predictions.sparkSession, output_dir, "quality.json", metrics_json)
    log.info("held-out quality of %s: %s", output_dir, metrics_json)
    return saved

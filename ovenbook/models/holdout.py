"""Model evaluation on holdout data."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

# By default, models are trained on the data before this date.
DEFAULT_CUTOFF = date(2015, 1, 4)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's saved output, with holdout scores for the model and a simple baseline."""

    rows: DataFrame
    measure: str
    model: float
    baseline: float

    def report(self) -> DataFrame:
        """Log both scores and return the output."""
        log.info("%s: model %s, baseline %s", self.measure, self.model, self.baseline)
        return self.rows

"""Shared training, scoring and logging steps for regression runs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame

from shoplore.operators.fitting import fit, with_prediction
from shoplore.operators.metrics import regression_metrics
from shoplore.operators.sampling import get_test_split, split_sizes, get_train_split
from shoplore.plans.tracking.runs import Run, RunLog


@dataclass(frozen=True)
class RegressionPipeline:
    """A regression pipeline for data with a `split` column and unique `keys`. The last stage must be the regressor."""

    stages: Sequence[Estimator | Transformer]
    keys: Sequence[str]
    output: str = "prediction"
    floor: float | None = None

    def fit_predict(self, df: DataFrame) -> tuple[PipelineModel | None, DataFrame]:
        """Fit on the training split and score all rows. If it is empty, the model is None and predictions are null."""
        model = fit(Pipeline(stages=list(self.stages)), get_train_split(df), self.keys)
        return model, with_prediction(model, df, self.output, floor=self.floor)

    def run(self, df: DataFrame, log: RunLog, run: Run, artifact: str) -> DataFrame:
        """Fit and predict, save the model, and log the run with its split sizes and test metrics."""
        model, predictions = self.fit_predict(df)
        log.save_model(run, artifact, model)
        run.metrics.update(split_sizes(df))
        run.metrics.update(
            regression_metrics(
                get_test_split(predictions), self.stages[-1].getLabelCol(), self.output
            )
        )
        log.record(run)
        return predictions

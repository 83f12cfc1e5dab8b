"""Scoring of new forms and stored visits with the published form models."""

from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import normalize, sql
from wardline.jobs import events
from wardline.jobs.decisions import COMPLETED
from wardline.jobs.scoring import SCORER_OUTPUTS, Scorer, score_forms
from wardline.jobs.serials import SCORE_IDS
from wardline.ml.forms import DISEASE, TRIAGE, FormModel, Task
from wardline.ml.registry import Registry
from wardline.operators.meter import RowMetrics, build_metrics_row
from wardline.session import run_concurrently, repartition_small_scan
from wardline.sources.store import Store
from wardline.sources.tables import SCORES_TABLE
from wardline.vocabulary import CONDITIONS_FIELD, DISEASE_CLASSES, TRIAGE_SUFFIXES

# SQL expressions that convert each model's ``probabilities`` array to the score table's schema.
_PROBABILITY_EXPRS = {
    TRIAGE: f"struct({', '.join(f'probabilities[{index}]' for index in range(len(TRIAGE_SUFFIXES)))})",
    DISEASE: f"arrays_zip(array({sql.literals(DISEASE_CLASSES)}), probabilities)",
}


class ModelScorer:
    """A scorer that lazily loads and applies a registry's current triage and disease models."""

    def __init__(self, registry: Registry):
        self.registry = registry

    def __call__(self, forms: DataFrame) -> DataFrame:
        has_form = F.col("ficha_snapshot").isNotNull()
        for model, version in self._models:
            output_col = f"{model.task.family}_probabilities"
            forms = model.score(forms, "ficha_snapshot").select(
                *forms.columns,
                F.when(
                    has_form,
                    F.expr(_PROBABILITY_EXPRS[model.task]).cast(
                        SCORER_OUTPUTS[output_col]
                    ),
                ).alias(output_col),
                F.when(has_form, version).alias(f"{model.task.family}_version"),
            )
        return forms

    @cached_property
    def _models(self) -> list[tuple[FormModel, str]]:
        def load_model(task: Task) -> tuple[FormModel, str]:
            saved_model = self.registry.current(task.family)
            return FormModel.load(task, saved_model), saved_model.version

        return run_concurrently(
            self.registry.spark,
            *(partial(load_model, task) for task in _PROBABILITY_EXPRS),
        )


def score_visits(
    store: Store, visits_df: DataFrame, scorer: Scorer, now: datetime
) -> DataFrame:
    """Score every stored visit and append the predictions with a snapshot of the normalised input form.

    Also record an event with the completed and pending counts, at warning level if any form is pending.
    """
    run_id = f"score-{now:%Y%m%dT%H%M%S}"
    with store.commit() as commit:
        visits_with_ids_df = SCORE_IDS.assign(
            commit, visits_df, ["admission_id"], "score_id"
        )
        requests_df = repartition_small_scan(visits_with_ids_df).select(
            "score_id",
            F.col("pseudo_id").alias("patient_pseudo_id"),
            "admission_id",
            normalize.build_model_input(F.col(CONDITIONS_FIELD)).alias(
                "ficha_snapshot"
            ),
            F.lit(run_id).alias("correlation_id"),
            F.lit("stored_visits").alias("source"),
            F.lit(now).alias("ingested_at"),
            F.lit(f"scoring:{run_id}").alias("processed_by"),
        )
        metrics = RowMetrics(completed=f"count_if(status = '{COMPLETED}')")
        scores_df = commit.append(
            SCORES_TABLE, score_forms(requests_df, scorer), meter=metrics
        )
        counts = {
            "triage_completed": metrics["completed"],
            "triage_pending": metrics["rows"] - metrics["completed"],
        }
        run_df = build_metrics_row(store.spark, "at", **counts).withColumns(
            {"at": F.lit(now), "run_id": F.lit(run_id)}
        )
        level = "warning" if counts["triage_pending"] else "info"
        done_event = events.event(
            "pipeline.ml.done", "Forms scored", *counts, level=level
        )
        events.record(
            commit, events.build_events(run_df, done_event, run="run_id", at="at")
        )
        return scores_df

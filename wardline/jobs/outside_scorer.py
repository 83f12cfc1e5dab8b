"""Score forms with user-supplied Python code, such as a model service client, that may fail or hang on some forms."""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardline.operators.sandbox import ERROR, CallResult, Sandbox
from wardline.session import pickle_modules_by_value
from wardline.sources.tables import (
    DISEASE_PROBABILITIES_TYPE,
    TRIAGE_PROBABILITIES_TYPE,
)
from wardline.vocabulary import DISEASE_CLASSES, FORM_FIELDS, TRIAGE_CLASSES

# A prediction is a class label (probability 1) or per-class probabilities. A response is a (triage, disease) pair.
Prediction = str | Mapping[str, float]
ScorerResponse = tuple[Prediction, Prediction]

TIMEOUT = timedelta(seconds=5)

_RESPONSE_SCHEMA = f"""
    triage_probabilities {TRIAGE_PROBABILITIES_TYPE}, disease_probabilities {DISEASE_PROBABILITIES_TYPE},
    failure string, failure_cause string"""


@dataclass(frozen=True)
class ExternalScorer:
    """A scorer that calls ``score`` with each form, as a dictionary of its fields and its ``admission_id``.

    If ``batch_size`` is set, ``score`` instead receives an Arrow record batch of up to that many forms and returns one
    response per form. A failed batch is bisected within the task until the failing forms are isolated.

    A form's ``failure`` is timeout if the call does not respond within ``timeout``. It is error if the call raises,
    crashes its process or returns an invalid response, or if the snapshot is null. Other forms are unaffected, and
    scoring takes one Spark job regardless of failures. During intake ``admission_id`` is ``None``, as none exists yet.
    """

    score: (
        Callable[[dict[str, Any]], ScorerResponse]
        | Callable[[pa.RecordBatch], Sequence[ScorerResponse]]
    )
    timeout: timedelta = TIMEOUT
    version: str = "outside"
    batch_size: int | None = None

    def __post_init__(self) -> None:
        if self.timeout <= timedelta(0) or (
            self.batch_size is not None and self.batch_size < 1
        ):
            raise ValueError("the time-out and the batch size must be positive")

    def __call__(self, forms: DataFrame) -> DataFrame:
        response_schema = StructType.fromDDL(_RESPONSE_SCHEMA)

        @F.arrow_udf(response_schema)
        def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            invoke = self._ask_in_batches if self.batch_size else self._ask_singly
            with Sandbox(self._checked_call, self.timeout.total_seconds()) as sandbox:
                for requests in batches:
                    results, null_error = iter(
                        invoke(sandbox, requests.drop_null())
                    ), CallResult(None, ERROR, "no form")
                    aligned = (
                        next(results) if not_null else null_error
                        for not_null in requests.is_valid().to_pylist()
                    )
                    rows = [
                        (*(result or (None, None)), failure, cause)
                        for result, failure, cause in aligned
                    ]
                    yield pa.array(rows, to_arrow_type(response_schema))

        admission_id = (
            F.col("admission_id")
            if "admission_id" in forms.columns
            else F.lit(None).cast("long")
        )
        fields = F.struct(
            admission_id.alias("admission_id"),
            *(f"ficha_snapshot.{field}" for field in FORM_FIELDS),
        )
        # Mark the UDF nondeterministic, since Spark may evaluate a deterministic one more than once per row.
        response_col = score_udf.asNondeterministic()(
            F.when(F.col("ficha_snapshot").isNotNull(), fields)
        )
        scored = forms.withColumn("_answer", response_col).select(
            *forms.columns, "_answer.*"
        )
        version = F.when(F.col("failure").isNull(), self.version)
        return scored.withColumns(
            {"triage_version": version, "disease_version": version}
        )

    def _ask_singly(
        self, sandbox: Sandbox, requests: pa.StructArray
    ) -> list[CallResult]:
        return sandbox.call_each(requests.to_pylist())

    def _ask_in_batches(
        self, sandbox: Sandbox, requests: pa.StructArray
    ) -> list[CallResult]:
        indices, results = list(range(len(requests))), {}
        chunks = [
            indices[start : start + self.batch_size]
            for start in indices[:: self.batch_size]
        ]
        while chunks:
            batches = [
                pa.RecordBatch.from_struct_array(requests.take(chunk))
                for chunk in chunks
            ]
            attempts, chunks = zip(chunks, sandbox.call_each(batches)), []
            for chunk, call_result in attempts:
                if not call_result.failure:
                    results.update(zip(chunk, map(CallResult, call_result.result)))
                elif len(chunk) == 1:
                    results[chunk[0]] = call_result
                else:
                    chunks += [chunk[: len(chunk) // 2], chunk[len(chunk) // 2 :]]
        return [results[index] for index in indices]

    def _checked_call(self, request: dict[str, Any] | pa.RecordBatch) -> Any:
        if not self.batch_size:
            return _to_storage_format(self.score(request))
        return [
            _to_storage_format(response)
            for response, _ in zip(
                self.score(request), range(len(request)), strict=True
            )
        ]


def _to_storage_format(
    response: ScorerResponse,
) -> tuple[tuple[float, ...], list[tuple[str, float]]]:
    triage, disease = response
    triage_probs = _probabilities(triage, TRIAGE_CLASSES)
    disease_probs = list(_probabilities(disease, DISEASE_CLASSES).items())
    return (
        tuple(triage_probs.get(label, 0.0) for label in TRIAGE_CLASSES),
        disease_probs,
    )


def _probabilities(prediction: Prediction, classes: Sequence[str]) -> dict[str, float]:
    probs = (
        {prediction: 1.0}
        if isinstance(prediction, str)
        else {str(label): float(p) for label, p in prediction.items()}
    )
    if not any(probs.values()) or not all(
        label in classes and 0 <= p <= 1 for label, p in probs.items()
    ):
        raise ValueError(
            f"{prediction!r} is no verdict on the classes {', '.join(classes)}"
        )
    return probs


pickle_modules_by_value(sys.modules[__name__])

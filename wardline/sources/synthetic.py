"""Synthetic intake forms with a realistic admissions case mix, for demos, load tests and initial model training."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.draws import DEFAULT_SEED, uniform
from wardline.vocabulary import (
    CODES,
    CONDITIONS,
    CONDITIONS_FIELD,
    FORM_FIELDS,
    NO_CONDITION,
)

# Probability of each code, in CODES order.
CODE_SHARES = {
    "sexo": (0.48, 0.50, 0.02),
    "fumador": (0.65, 0.22, 0.13),
    "motivo_principal": (0.08, 0.10, 0.18, 0.17, 0.15, 0.05, 0.27),
    "duracion_sintomas": (0.35, 0.35, 0.18, 0.12),
    "fiebre_subjetiva": (0.55, 0.30, 0.15),
    "dificultad_respiratoria_subjetiva": (0.60, 0.22, 0.13, 0.05),
    "tos": (0.55, 0.28, 0.17),
    "contacto_covid_reciente": (0.15, 0.55, 0.30),
}
# Prevalence of each chronic condition, in CONDITIONS order.
CONDITION_SHARES = (0.10, 0.15, 0.08, 0.07, 0.03)
# Inclusive age ranges and the fraction of patients in each.
AGE_SHARES = {(0, 17): 0.10, (18, 85): 0.70, (86, 110): 0.20}
# Mean, standard deviation, minimum and maximum of each measurement, followed by the null rate.
MEASUREMENTS = {"peso_kg": (75, 15, 40, 150), "altura_cm": (170, 10, 140, 205)}
UNKNOWN_MEASUREMENT_SHARE = 0.10
PREGNANCY_SHARE = 0.05
# Probability of each pain score relative to the previous one (geometric decay).
PAIN_DECAY = 0.75


def generate_synthetic_forms(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``count`` typed forms with ``form_id`` starting at 1. Deterministic for a given seed on any cluster."""

    def rand(salt: str) -> Column:
        return uniform("form_id", seed, salt)

    def randint(low: int, high: int, salt: str) -> Column:
        return F.floor(rand(salt) * (high - low + 1)).cast("int") + low

    def sample_weighted(
        values: Sequence[Column | str], weights: Sequence[float], salt: str
    ) -> Column:
        candidates = (
            F.when(rand(salt) < bound, value)
            for value, bound in zip(values, accumulate(weights))
        )
        return F.coalesce(*candidates, F.lit(values[-1]))

    def sample_measurement(
        field: str, mean: int, stddev: int, low: int, high: int
    ) -> Column:
        normal = F.sqrt(-2 * F.log(rand(f"{field} radius"))) * F.cos(
            2 * math.pi * rand(f"{field} angle")
        )
        clipped = F.least(F.greatest(mean + stddev * normal, F.lit(low)), F.lit(high))
        return F.when(
            rand(f"{field} known") >= UNKNOWN_MEASUREMENT_SHARE, clipped.cast("int")
        )

    conditions = F.array_compact(
        F.array(
            *(
                F.when(rand(name) < p, name)
                for name, p in zip(CONDITIONS, CONDITION_SHARES)
            )
        )
    )
    fields = {
        field: sample_weighted(CODES[field], weights, field)
        for field, weights in CODE_SHARES.items()
    }
    fields |= {
        field: sample_measurement(field, *params)
        for field, params in MEASUREMENTS.items()
    }
    fields |= {
        "edad": sample_weighted(
            [randint(*ages, "age") for ages in AGE_SHARES],
            list(AGE_SHARES.values()),
            "age range",
        ),
        CONDITIONS_FIELD: F.when(
            (F.size(conditions) == 0) & (rand("says none") < 0.5), F.lit([NO_CONDITION])
        ).otherwise(conditions),
        "intensidad_dolor": F.least(
            F.floor(F.log(PAIN_DECAY, rand("pain"))), F.lit(10)
        ).cast("int"),
        "hora_envio": randint(0, 23, "hour"),
    }
    pregnant = F.when(rand("pregnancy") < PREGNANCY_SHARE, "si").otherwise("no")
    pregnancy = F.when(
        F.expr("sexo = 'F' AND edad BETWEEN 15 AND 55"), pregnant
    ).otherwise("na")
    ids = spark.range(1, count + 1).toDF("form_id")
    return (
        ids.withColumns(fields)
        .withColumn("embarazo", pregnancy)
        .select("form_id", *FORM_FIELDS)
    )

"""Edge-case rows for the test tables. All content is synthetic, including the corrupted text and personal data."""

import json
from datetime import UTC, datetime, timedelta
from math import inf, log, nan

from tests.support import VALID_FORM, at, csv_file
from wardline.plans.common import AS_OF

ONE_MICROSECOND = timedelta(microseconds=1)

_NUMBERS = [
    "72.0",
    "45.7",
    "72,5",
    "1e2",
    " 7\u00a0",
    "+5",
    "-0.9",
    "-1",
    "120.9",
    "121",
    "9" * 400,
    "4\n",
]
_NUMBERS += [
    "４２",
    "5.",
    ".5",
    "2147483648",
    "\x1c5",
    "",
    " ",
    "NA",
    "na",
    "NONE",
    None,
]
_CODES = {
    "sexo": ["M", "m", " F", "MUJER", "Otro", "\u3000hombre\t", "null", None],
    "fumador": ["SÍ", "si\u0301", "Ex Fumador", "fumador", "N/A"],
    "motivo_principal": [
        "Dolor Torácico",
        "síntomas neurologicos",
        "sintomas neurologicos",
        "fiebre\n",
    ],
    "duracion_sintomas": ["1–3 días", "4-7 DIAS", "Más de 1 semana", ">1SEM"],
    "enfermedades_cronicas": [
        "Cardiopatía, ASMA-EPOC,ninguna,gota",
        "ninguna|ninguna",
        " a||diabetes,x|diabetes ",
    ],
}

INTAKE_ROWS = [
    *(
        {field: text}
        for field in ("edad", "peso_kg", "hora_envio")
        for text in _NUMBERS
    ),
    *({field: text} for field, texts in _CODES.items() for text in texts),
    *(
        {"sexo": sex, "embarazo": state}
        for sex in "MF"
        for state in ("si", "na", "NA", None)
    ),
    *(
        {"pseudo_id": pseudo_id}
        for pseudo_id in (
            "PAT-000001",
            "PAT-000001",
            "pat-000001",
            "PAT-000001\n",
            "PAT-12345",
            "nan",
        )
    ),
    {
        "pseudo_id": "NEW",
        "edad": "x",
        "received_at": at(days=-1),
        "source_file": "early.csv",
        "run_id": "r0",
    },
    {
        "pseudo_id": "NEW",
        "source_file": "é.csv",
        "enfermedades_cronicas": " a||b ",
        "run_id": "r2",
    },
    {
        "pseudo_id": "NEW",
        "source_file": "😀.csv",
        "motivo": 'say "x"\\',
        "nombre": "Zorvath",
        "run_id": "r3",
    },
    dict.fromkeys(VALID_FORM),
    dict.fromkeys(VALID_FORM, "NA"),
    *[{"row_index": 1000, "pseudo_id": "PAT-000002"}] * 3,
    *[{"row_index": 1001, "edad": "-4", "tos": "x", "dni": "00000000X"}] * 2,
]

LANDING_FILES = [
    *(
        {"content": content}
        for content in [
            b"",
            b"\n\r\n",
            b"\xef\xbb\xbf",
            b"edad,sexo",
            b"\xef\xbb\xbfedad,edad,DNI,DNI,dni, email\r\n\r\n1,2,a,,c,d\r\n3\r\n",
            b'motivo,edad\n"a,""b""\r\n\nc"tail"x,"NA"\n""\n \n',
            b'motivo\n"never closed\n',
            b'motivo\n"doubled""\n',
            b'"open header\n1\n',
            b'motivo,edad\nmid"quote,1\n "spaced,2\n',
            b"edad,motivo\n1,2,\n",
            b"edad,motivo\n1,a\rb\n2,c\r",
            b"edad;sexo\n1;M\n",
            b'motivo,edad\n"back\\",1\n',
            b"motivo\ncaf\xe9\n",
            b"motivo\n\xed\xa0\x80\n",
            b"Nombre,nombre_centro\n",
            csv_file({}, {}, {"edad": "200"}, {"nombre": "Zorvath"}, extra=["nombre"]),
            csv_file({}, {}, {"edad": "200"}, {"nombre": "Zorvath"}, extra=["nombre"]),
        ]
    ),
    {"file_key": "patients/upper.CSV", "content": csv_file({})},
    {
        "file_key": "elsewhere/año 1.csv",
        "content": csv_file({}),
        "uploaded_at": at(days=-1),
    },
]


def _form_body(**overrides):
    return json.dumps(VALID_FORM | overrides)


WEB_FORMS = [
    *(
        {"body": body}
        for body in [
            None,
            "",
            "null",
            "[]",
            "7",
            '"{}"',
            "{}",
            " {} ",
            _form_body()[:-1],
            _form_body() + " x",
        ]
    ),
    *(
        {"body": body}
        for body in [
            _form_body() + "]",
            _form_body() + "," + _form_body(),
            _form_body().replace('"', "'"),
        ]
    ),
    *(
        {"body": _form_body(edad=age)}
        for age in ["45", 45.9, 100.0, True, None, "", "NA", [1], 10**30, 12345678.5]
    ),
    *({"body": _form_body(hora_envio=hour)} for hour in [None, "", 24]),
    *({"body": _form_body(peso_kg=weight)} for weight in [0, 0.0, "70", 70.5, False]),
    *(
        {
            "body": _form_body(
                motivo_principal="dolor_toracico", enfermedades_cronicas=conditions
            )
        }
        for conditions in [
            [" CARDIOPATÍA", None, 3, {"a": 1}],
            "cardiopatia",
            '["cardiopatia"]',
            {"a": [1]},
            None,
        ]
    ),
    {
        "body": _form_body(
            sexo="Otro",
            fumador="Sí",
            duracion_sintomas="1–3 días",
            tos=1,
            cliente={"edad": 200},
        )
    },
    *[{"correlation_id": "twice"}] * 2,
]

PATIENTS = [
    {},
    {
        "edad": 121,
        "sexo": "",
        "peso_kg": 0,
        "altura_cm": -1,
        "fumador": "No",
        "embarazo": None,
    },
    {
        "peso_kg": 80,
        "altura_cm": 160,
        "enfermedades_cronicas": [None, "", "cardiopatia", "x"],
        "edad": 65,
    },
    {"peso_kg": 2**31 - 1, "altura_cm": 1},
    {"peso_kg": 2**31 - 1, "altura_cm": 2**31 - 1},
    *(
        {"pseudo_id": pseudo_id}
        for pseudo_id in (
            "PAT-999990",
            "PAT-" + "9" * 19,
            "PAT-9999999\n",
            "pat-9999999",
        )
    ),
]

ADMISSIONS = [
    {},
    {
        "motivo_principal": None,
        "intensidad_dolor": None,
        "tos": "seca",
        "fiebre_subjetiva": "leve",
    },
    {
        "paciente_pseudo_id": "PAT-000003",
        "motivo_principal": "dolor_toracico",
        "fecha_ingreso": AS_OF,
    },
    {
        "paciente_pseudo_id": "PAT-000003",
        "fiebre_subjetiva": "ALTA",
        "tos": "",
        "hora_envio": 24,
    },
    {
        "motivo_principal": "dolor_abdominal",
        "intensidad_dolor": 11,
        "duracion_sintomas": "?",
    },
    {"ingested_at": at(days=-1)},
    {
        "paciente_pseudo_id": "unknown",
        "fecha_ingreso": datetime(1900, 1, 1, tzinfo=UTC),
    },
    {"fecha_ingreso": datetime(1900, 1, 1, tzinfo=UTC) - ONE_MICROSECOND},
    {"fecha_ingreso": datetime(1500, 3, 1, tzinfo=UTC)},
    *(
        {
            "paciente_pseudo_id": "PAT-000002",
            "fecha_ingreso": AS_OF + timedelta(days=1) + n * ONE_MICROSECOND,
        }
        for n in (0, 1)
    ),
]


def _triage_scores(alta, media, baja):
    return {"triage_probabilities": {"alta": alta, "media": media, "baja": baja}}


def _disease_scores(*entries):
    probabilities = [
        entry and {"label": entry[0], "probability": entry[1]} for entry in entries
    ]
    return {"disease_probabilities": probabilities}


_PENDING = {"status": "pending_triage"}
_ORPHAN = {
    "reconciliation_status": "awaiting_patient_sync",
    "patient_pseudo_id": "unknown",
}

FORM_SCORES = [
    _triage_scores(0.1, 0.45, 0.45)
    | _disease_scores(("b", 0.35), ("a", 0.5), ("c", 0.15)),
    _triage_scores(0.5 - 1e-10, 0.5, 0.0)
    | _disease_scores(("d", 0.25), ("c", 0.25), ("b", 0.25), ("b", 0.25)),
    _triage_scores(nan, 0.5, 0.5)
    | _disease_scores(None, (None, 0.9), ("a", nan), ("b", inf), ("rara_COSA", 0.125)),
    _triage_scores(inf, 0.0, None) | _disease_scores(("a", -0.5), ("b", -0.5)),
    _triage_scores(0.9, 0.1, 0.0)
    | _disease_scores(("traumatismo", 0.375))
    | {"status": "Completed"},
    {"ingested_at": at(microseconds=-1)} | _disease_scores(),
    *(
        {"admission_id": 7, "patient_pseudo_id": "PAT-000002"} | _PENDING
        for _ in range(4)
    ),
    {"admission_id": 8, "ficha_snapshot": None} | _PENDING,
    {"admission_id": 9, "ficha_snapshot": dict.fromkeys(VALID_FORM)} | _PENDING,
    {"admission_id": 10} | _PENDING,
    {"admission_id": 10}
    | _triage_scores(0.4, 0.4, 0.2)
    | _disease_scores(("traumatismo", 0.375)),
    *(
        _ORPHAN | {"ingested_at": AS_OF - timedelta(days=1) - n * ONE_MICROSECOND}
        for n in (0, 1)
    ),
    _ORPHAN | {"patient_pseudo_id": "PAT-000003"},
]


def _health_check_event(minutes, healthy, target="db"):
    payload = json.dumps({"target": target, "healthy": healthy})
    return {"event": "health.check", "ts": at(minutes=minutes), "payload": payload}


_PAYLOADS = [
    '{"valid": 3, "rejected": "4", "records_in": 5.5}',
    '{"valid": 3',
    '{"valid": 1} x',
    "[]",
    None,
    "{}",
]
_PAYLOADS += ['{"rejected": {"valid": 9}, "valid": 2, "records_in": true}']
_PAYLOADS += [json.dumps({"valid": 10**30, "rejected": 2})]

SYSTEM_EVENTS = [
    *({"ts": at(minutes=minutes)} for minutes in (0, 0, 9.99, 10, 15, 20, 45)),
    dict.fromkeys(["event", "correlation_id"]),
    *({"level": level, "correlation_id": "-"} for level in (None, "WARNING", "error")),
    {"event": "a:b", "correlation_id": "c"},
    {"event": "a", "correlation_id": "b:c"},
    *(
        {"ts": AS_OF + offset, "correlation_id": "edge"}
        for offset in (timedelta(minutes=-10), 0 * ONE_MICROSECOND, ONE_MICROSECOND)
    ),
    {"ts": AS_OF, "message": "again"},
    *({"ts": AS_OF - timedelta(days=90) - n * ONE_MICROSECOND} for n in (0, 1)),
    {"ts": at(days=400)},
    *(
        {"event": "pipeline.run.end", "payload": payload, "ts": at(days=n)}
        for n, payload in enumerate(_PAYLOADS)
    ),
    *[
        {
            "event": "pipeline.run.end",
            "payload": '{"valid": 7}',
            "correlation_id": None,
            "ts": at(days=-3),
        }
    ]
    * 2,
    *(
        _health_check_event(minutes, healthy)
        for minutes, healthy in [
            (0, False),
            (5, False),
            (6, True),
            (6, False),
            (90, False),
        ]
    ),
    *(
        _health_check_event(minutes, healthy, "model")
        for minutes, healthy in [(0, False), (1, "true"), (7, False), (7, True)]
    ),
    *(_health_check_event(minutes, False, target=5) for minutes in (0, 30)),
]


def _run_end_log_line(**fields):
    return {"line": json.dumps({"event": "pipeline.run.end", **fields})}


CONTAINER_LOGS = [
    *({"line": "same", "collected_at": at(minutes=minutes)} for minutes in (0, 5)),
    {"line": "same", "container": "api-1"},
    {"line": "same", "compose_service": None, "container": "//x"},
    {"line": "same", "logged_at": at(microseconds=1)},
    *({"collected_at": at(hours=2) + n * ONE_MICROSECOND} for n in (0, 1)),
    *({"compose_project": project} for project in (None, "other")),
    {"line": ""},
    _run_end_log_line(correlation_id="r1", level="ERROR", duration_ms=5, records_in=2),
    _run_end_log_line(correlation_id=7, level=True, duration_ms="5", records_in=2.0),
    {"line": '{"event": "pipeline.run.end", "correlation_id": "cut'},
    {"line": "pipeline-run-end"},
    *(
        {"logged_at": AS_OF - timedelta(hours=168) - n * ONE_MICROSECOND}
        for n in (0, 1)
    ),
]

LABELLED_FORMS = [
    {
        "peso_kg": None,
        "altura_cm": None,
        "enfermedades_cronicas": "diabetes| asma_epoc|Cardiopatia",
    },
    {
        "peso_kg": 61,
        "altura_cm": None,
        "sexo": "😀",
        "target": "alta",
        "tos": "it's ${env:HOME}\\",
    },
    {
        "peso_kg": 62,
        "altura_cm": None,
        "sexo": "ｚ",
        "disease_target": "other",
        "intensidad_dolor": 9,
    },
]

_MINIMAL_PNG = bytes.fromhex("89504E470D0A1A0A0000000049454E44AE426082")
RADIOGRAPHS = [
    {"filepath": "COVID/images/a.PNG", "content": _MINIMAL_PNG},
    {
        "filepath": "Normal/images/deep/b.jpg",
        "content": _MINIMAL_PNG,
        "uploaded_at": at(days=-1),
    },
    {
        "filepath": "Normal/images/c.txt",
        "content": _MINIMAL_PNG,
        "uploaded_at": at(days=-2),
    },
    {"filepath": "Lung_Opacity/images/masks/d.png", "content": b"\xff\xd8\xff\xd9"},
    {"filepath": "covid/images/e.png", "content": _MINIMAL_PNG[:-1]},
    {"filepath": "Viral Pneumonia/images/.png", "uploaded_at": at(days=9)},
    {"filepath": "uploads/", "content": b"x"},
    {"filepath": "uploads/f.png\n", "content": b"x"},
]

_LOGITS = [
    [0.0, 0.0, 0.0],
    [1e308, -1e308, 0.0],
    [5.0, 5.0, 1.0],
    [0.0, 0.0, log(9)],
    [0.0, 0.0, 800.0],
    None,
    [],
]
_LOGITS += [
    [1.0, 2.0],
    [1.0, 2.0, 3.0, 4.0],
    [nan, 0.0, 0.0],
    [None, 0.0, 0.0],
    [0.0, 0.0, inf],
]
RADIOGRAPH_SCORES = [
    *({"logits": logits} for logits in _LOGITS),
    {"logits": [0.0, 0.0, 9.0], "patient_pseudo_id": "PAT-000001", "radiograph_id": 99},
    {"radiograph_id": 2, "model_version": "rx-netwide-20260327-3e9b54d8"},
]

_MODELS = {
    "triage/a/metrics.json": {
        "confusion_matrix": {"labels": ["Alta", "Baja"], "values": [[5, 0], [0, 5]]},
        "feature_importance_permutation": {
            "z": 0.2,
            "a": 0.2,
            "text": "1",
            "hora_envio": -0.1,
            "none": None,
        },
        "per_class": {
            "z": {"f1": 0.5, "support": 3},
            "m": {},
            "a": {"f1": 0.5, "recall": 1},
        },
    },
    "triage/a/metadata.json": {},
    "triage/current/metrics.json": {"per_class": {"z": {}}},
    "disease/a/metrics.json": {"feature_importance_permutation": {"hora_envio": -1}},
    "disease/a/metadata.json": {"model_version": "v"},
    "radiography/a/metrics.json": {
        "f1_macro": "high",
        "accuracy": 1,
        "confusion_matrix": [[0, 2, 2], [2, 0, 3], [1, 1, 9]],
    },
    "radiography/a/metadata.json": {"config": "none", "version": None},
    "radiography/b/metrics.json": {"f1_macro": 0.5, "backbone": "x", "test_rows": 4},
    "radiography/b/metadata.json": {
        "config": {"backbone": "y"},
        "best_val_f1_macro": 0,
    },
    "radiography/b/old/metrics.json": {"f1_macro": 0.9},
    "radiography/c/metadata.json": {},
}
_EPOCHS = [
    "0.5,warmup,2",
    "0.9,warmup,2",
    "nan,warmup,3",
    "0.5,warmup,1",
    "0.7,finetune,x",
    "0.7,finetune,4.5",
    "0.1",
]
_EPOCHS += [
    *(f"4e-1,warmup,{epoch}" for epoch in range(10, 15)),
    "0.5,finetune,20",
    "0.99,finetune,21",
]
MODEL_FILES = [
    *(
        {"filepath": path, "content": json.dumps(content, indent=1)}
        for path, content in _MODELS.items()
    ),
    {
        "filepath": "radiography/c/metrics.json",
        "content": '{"f1_macro": 1, "per_class": {"a": {"f1": 1}}',
    },
    {
        "filepath": "radiography/a/history.csv",
        "content": "\r\n".join(["val_f1_macro,phase,epoch", *_EPOCHS]),
    },
    {"filepath": "radiography/b/history.csv", "content": ""},
]

TABLES = {
    "landing_files": LANDING_FILES,
    "intake_rows": INTAKE_ROWS,
    "web_forms": WEB_FORMS,
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "form_scores": FORM_SCORES,
    "system_events": SYSTEM_EVENTS,
    "container_logs": CONTAINER_LOGS,
    "labelled_forms": LABELLED_FORMS,
    "radiographs": RADIOGRAPHS,
    "radiograph_scores": RADIOGRAPH_SCORES,
    "model_files": MODEL_FILES,
}

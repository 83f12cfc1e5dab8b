"""Shared constants for intake form fields, categorical codes and model class labels."""

PATIENT_FIELDS = (
    "edad",
    "sexo",
    "peso_kg",
    "altura_cm",
    "enfermedades_cronicas",
    "fumador",
    "embarazo",
)
SYMPTOM_FIELDS = (
    "motivo_principal",
    "duracion_sintomas",
    "intensidad_dolor",
    "fiebre_subjetiva",
    "dificultad_respiratoria_subjetiva",
    "tos",
    "contacto_covid_reciente",
    "hora_envio",
)
FORM_FIELDS = PATIENT_FIELDS + SYMPTOM_FIELDS
CONDITIONS_FIELD = "enfermedades_cronicas"
NOTE_FIELD = "motivo"

# Inclusive bounds of the integer fields.
BOUNDS = {
    "edad": (0, 120),
    "peso_kg": (1, 500),
    "altura_cm": (40, 250),
    "intensidad_dolor": (0, 10),
    "hora_envio": (0, 23),
}

# Allowed codes for each categorical field.
CODES = {
    "sexo": ("M", "F", "Otro"),
    "fumador": ("no", "si", "exfumador"),
    "embarazo": ("si", "no", "na"),
    "motivo_principal": (
        "dolor_toracico",
        "dificultad_respiratoria",
        "fiebre",
        "dolor_abdominal",
        "traumatismo",
        "sintomas_neurologicos",
        "otro",
    ),
    "duracion_sintomas": ("<24h", "1-3d", "4-7d", ">1sem"),
    "fiebre_subjetiva": ("no", "leve", "alta"),
    "dificultad_respiratoria_subjetiva": ("no", "leve", "moderada", "grave"),
    "tos": ("no", "seca", "con_flema"),
    "contacto_covid_reciente": ("si", "no", "no_se"),
}

# Web form display labels, in the same order as CODES.
DISPLAY_LABELS = {
    "sexo": ("Masculino", "Femenino", "Otro"),
    "fumador": ("No", "Sí", "Ex-fumador"),
    "embarazo": ("Sí", "No", "No aplica"),
    "motivo_principal": (
        "Dolor torácico",
        "Dificultad respiratoria",
        "Fiebre",
        "Dolor abdominal",
        "Traumatismo",
        "Síntomas neurológicos",
        "Otro",
    ),
    "duracion_sintomas": ("Menos de 24 h", "1–3 días", "4–7 días", "Más de 1 semana"),
    "fiebre_subjetiva": ("No", "Leve", "Alta"),
    "dificultad_respiratoria_subjetiva": ("Ninguna", "Leve", "Moderada", "Grave"),
    "tos": ("No", "Seca", "Con flema"),
    "contacto_covid_reciente": ("Sí", "No", "No lo sé"),
}

# Default codes that scorers use for missing fields.
DEFAULT_CODES = {
    "sexo": "Otro",
    "fumador": "no",
    "embarazo": "na",
    "motivo_principal": "otro",
    "duracion_sintomas": "<24h",
    "fiebre_subjetiva": "no",
    "dificultad_respiratoria_subjetiva": "no",
    "tos": "no",
    "contacto_covid_reciente": "no_se",
}

# Chronic conditions, and the sentinel value for a patient who reports none.
CONDITIONS = ("diabetes", "hipertension", "asma_epoc", "cardiopatia", "inmunosupresion")
NO_CONDITION = "ninguna"

# CSV values treated as null. Lowercase "na" is excluded because it is a valid pregnancy code.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

# Lowercase names of PII columns, which must never be stored.
PII_COLUMNS = (
    "nombre",
    "apellido",
    "apellidos",
    "name",
    "surname",
    "dni",
    "nie",
    "nif",
    "ssn",
    "email",
    "correo",
    "telefono",
    "telefono_movil",
    "phone",
    "mobile",
    "direccion",
    "address",
    "domicilio",
)

# Triage classes are ordered by descending severity, image classes by ascending severity.
TRIAGE_CLASSES = ("Alta", "Media", "Baja")
IMAGE_CLASSES = ("Sana", "Neumonía", "COVID-19")
DISEASE_CLASSES = (
    "gripe_resfriado",
    "neumonia_sospecha",
    "covid_sospecha",
    "asma_epoc_exacerbacion",
    "cardiopatia_aguda_sospecha",
    "gastroenteritis",
    "apendicitis_sospecha",
    "traumatismo",
    "cefalea_migrana",
    "ictus_sospecha",
    "inespecifico",
)

# Column name suffixes, in the same order as the corresponding classes.
TRIAGE_SUFFIXES = ("alta", "media", "baja")
IMAGE_SUFFIXES = ("sana", "neumonia", "covid")

# Maps each labelled folder in the image store to its image class.
FOLDER_CLASSES = {
    "Normal": "Sana",
    "Viral Pneumonia": "Neumonía",
    "Lung_Opacity": "Neumonía",
    "COVID": "COVID-19",
}

# Counters in the payload of a batch run's end event.
RUN_COUNTERS = (
    "records_in",
    "valid",
    "rejected",
    "pacientes_insertados",
    "ingresos_insertados",
    "triage_completed",
    "triage_pending",
)

# Staged records are keyed by source file and row index, and processed in arrival order.
ROW_KEY = ("source_file", "row_index")
ARRIVAL_ORDER = ("received_at", *ROW_KEY)

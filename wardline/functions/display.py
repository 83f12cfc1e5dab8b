"""Display formatting for lists and exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions import sql

# Display name for each disease class.
DISEASE_NAMES = {
    "gripe_resfriado": "Gripe / resfriado",
    "neumonia_sospecha": "Sospecha de neumonía",
    "covid_sospecha": "Sospecha de COVID-19",
    "asma_epoc_exacerbacion": "Exacerbación asma/EPOC",
    "cardiopatia_aguda_sospecha": "Sospecha cardiopatía aguda",
    "gastroenteritis": "Gastroenteritis",
    "apendicitis_sospecha": "Sospecha de apendicitis",
    "traumatismo": "Traumatismo",
    "cefalea_migrana": "Cefalea / migraña",
    "ictus_sospecha": "Sospecha de ictus",
    "inespecifico": "Cuadro inespecífico",
}
# Titles for a differential diagnosis with one, two and three entries.
DIFFERENTIAL_TITLES = (
    "Sospecha",
    "Sospecha — diagnóstico diferencial",
    "Diagnóstico diferencial",
)
MISSING_PLACEHOLDER = "—"


def disease_name(label: Column) -> Column:
    """Return the display name of a disease class. Unknown labels are converted to sentence case."""
    words = F.translate(label, "_", " ")
    fallback_name = F.concat(
        F.upper(F.substring(words, 1, 1)), F.lower(F.substr(words, F.lit(2)))
    )
    return F.coalesce(
        F.try_element_at(F.expr(sql.constant_map(DISEASE_NAMES)), label), fallback_name
    )


def percent(probability: Column) -> Column:
    """Format a probability as a whole percentage such as ``62%``, rounding half to even."""
    # Adding 0.0 normalizes negative zero.
    return F.format_string("%.0f%%", F.rint(probability * 100) + 0.0)


def format_differential_entry(entry: Column) -> Column:
    """Format a differential diagnosis entry as ``Name (62%)``, or as a dash if it is null."""
    text = F.concat(
        disease_name(entry["label"]),
        F.lit(" ("),
        percent(entry["probability"]),
        F.lit(")"),
    )
    return F.coalesce(text, F.lit(MISSING_PLACEHOLDER))


def differential_title(differential: Column) -> Column:
    """Return the title for a differential diagnosis based on its entry count, or null if it is empty."""
    return F.get(F.lit(list(DIFFERENTIAL_TITLES)), F.size(differential) - 1)

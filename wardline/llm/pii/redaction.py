"""PII detection and redaction for documents. Both are projections, with no shuffles or Python UDFs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import sql
from wardline.llm.expressions import bind, prefix_scan, struct_of
from wardline.llm.frames import with_text
from wardline.llm.pii.candidates import GENERATORS, candidates, certain
from wardline.llm.pii.model import SpanModel

CERTAIN_KINDS = tuple(generator.kind for generator in GENERATORS if generator.kind)


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Add a ``spans`` column with the PII detected in the full ``text``, ordered by start offset, then by generator.

    Each span has a ``kind``, ``start`` and exclusive ``stop`` offsets in code points, the same offsets in UTF-8 bytes,
    and a ``probability``. Spans of the ``CERTAIN_KINDS`` (well-formed email and IPv4 addresses, card numbers that pass
    the Luhn check, international phone numbers) are always included. Other candidates are included if their
    probability meets their threshold and they are not contained in an earlier span. Spans may overlap.

    Null and empty texts have no spans. Rows are processed independently, including duplicates. An existing ``spans``
    column is overwritten and other columns pass through. Empty input produces an empty DataFrame.
    """
    return docs.withColumn("spans", F.expr(_build_spans_sql(model or SpanModel.load())))


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. No rows are dropped, and null text stays null.
    """
    prev_stop = "coalesce(get(reach, n - 1), 0)"
    gap_sql = f"string(substr(bytes, {prev_stop} + 1, span.byte_start - {prev_stop}))"
    segment_sql = f"if(span.byte_start < {prev_stop}, '', {gap_sql} || '[' || upper(span.kind) || ']')"
    suffix_sql = "string(substr(bytes, coalesce(array_max(reach), 0) + 1))"
    redacted_sql = bind(
        f"array_join(transform(chosen, (span, n) -> {segment_sql}), '') || {suffix_sql}",
        chosen=_build_spans_sql(model or SpanModel.load()),
        reach=prefix_scan("chosen.byte_stop", "greatest({}, {})"),
        # Slice as binary: byte offsets resolve in constant time, whereas a string is scanned up to each offset.
        bytes="binary(text)",
    )
    return with_text(docs, F.expr(redacted_sql))


def _build_spans_sql(model: SpanModel) -> str:
    kinds = [generator.judged_kind for generator in GENERATORS]
    threshold_sql = f"array({sql.literals(model.thresholds[kind] for kind in kinds)})[found.generator]"
    span_struct = struct_of(
        kind=f"coalesce(certain_kind, array({sql.literals(kinds)})[found.generator])",
        **{
            field: f"found.{field}"
            for field in ("start", "stop", "byte_start", "byte_stop")
        },
        probability="probability",
    )
    accepted_span_sql = bind(
        f"if(certain_kind IS NOT NULL OR probability >= {threshold_sql}, {span_struct}, NULL)",
        certain_kind=certain(),
        probability=f"if(certain_kind IS NULL, {model.probability()}, 1)",
    )
    keep_condition = f"span.kind IN ({sql.literals(CERTAIN_KINDS)}) OR span.stop > coalesce(get(reach, n - 1), 0)"
    return bind(
        f"filter(selected, (span, n) -> {keep_condition})",
        selected=f"array_compact({candidates('text', accepted_span_sql)})",
        reach=prefix_scan("selected.stop", "greatest({}, {})"),
    )

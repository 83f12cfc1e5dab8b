"""PII candidate span generators and their format and context features."""

from typing import NamedTuple

from wardline.functions import sql
from wardline.llm.expressions import bind, prefix_scan, struct_of

CONTEXT_CHARS = 40


class CandidateGenerator(NamedTuple):
    """Extracts the leftmost non-overlapping matches of ``pattern`` from texts that pass the cheap prefilter ``needs``.

    A match that satisfies ``certain`` is PII of type ``kind`` regardless of context. All other matches are scored by
    the model and reported as ``judged_kind``. Patterns are written to run in linear time without growing the stack.
    """

    judged_kind: str
    pattern: str
    needs: str
    kind: str | None = None
    certain: str = "false"


def _rlike_sql(value: str, pattern: str) -> str:
    return f"{value} RLIKE {sql.literal(pattern)}"


_LUHN_TERM = "if((length(digits) - n) % 2 = 0, 2 * int(digit) - if(digit > '4', 9, 0), int(digit))"
_LUHN_SUM = f"aggregate(transform(split(digits, ''), (digit, n) -> {_LUHN_TERM}), 0, (total, term) -> total + term)"
_IS_CARD = f"length(digits) BETWEEN 12 AND 19 AND {_LUHN_SUM} % 10 = 0"
_IS_IP = "forall(split(found.value, '[.]'), part -> coalesce(try_cast(part AS double) <= 255, false))"
_MOD_97 = "(rest, c) -> (rest * if(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97"
_IBAN_SHAPE = _rlike_sql("found.value", r"\A[A-Z]{2}[0-9]{2}[A-Z0-9 ]{10,40}\z")
_IBAN_SYMBOLS = (
    "split(replace(substr(found.value, 5), ' ') || left(found.value, 4), '')"
)
_IS_IBAN = f"{_IBAN_SHAPE} AND aggregate({_IBAN_SYMBOLS}, 0, {_MOD_97}) = 1"

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[(](?i:at)[\])] ?| AT | @ )"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?| DOT )"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(body, '@')",
        kind="email",
        certain="true",
    ),
    CandidateGenerator(
        "dotted_number",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "has_digit",
        kind="ip",
        certain=_IS_IP,
    ),
    CandidateGenerator(
        "number",
        r"[0-9](?:[\x20-]?[0-9])++",
        "has_digit",
        kind="card",
        certain=_IS_CARD,
    ),
    CandidateGenerator(
        "irregular_phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="has_digit AND contains(body, '+')",
        kind="phone",
        certain="length(digits) BETWEEN 9 AND 15",
    ),
    CandidateGenerator(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{2,4}\) ?|[0-9]{3}\.)[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        "has_digit",
    ),
    CandidateGenerator(
        "embedded_card",
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}(?:[ .-][0-9]{4}){3})(?![0-9])",
        "has_digit",
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?+",
        "has_digit",
    ),
    CandidateGenerator(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!\w)",
        "contains(body, ':')",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{8,}+",
        "has_digit",
    ),
    CandidateGenerator(
        "access_key",
        r"A[KS]IA[A-Z0-9]{16}(?![A-Z0-9])",
        "contains(body, 'AKIA') OR contains(body, 'ASIA')",
    ),
    CandidateGenerator(
        "spelled_email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        needs=" OR ".join(
            f"contains(body, '{marker}')" for marker in ("[", "(", " AT ", " @ ")
        ),
    ),
)

# Context keywords that indicate the type of the number or token that follows.
CONTEXT_PATTERNS = {
    "phone": "phone|tel|call|mobile|cell|fax|whatsapp|telefon|handy|teléfono|móvil|téléphone|portable",
    "card": "card|visa|mastercard|amex|kreditkarte|tarjeta|carte",
    "identity": "ssn|social security|passport|taxpayer|patient id|ausweis|dni|pasaporte|passeport",
    "account": "iban|account|konto|cuenta|compte",
    "secret": "password|passwd|pwd|secret|token|key|apikey|bearer|passwort|contraseña|mot de passe",
    "harmless": "isbn|order|invoice|version|commit|sha|md5|checksum|build|sku|model|ref|page|total|timestamp|tracking",
}


def _count_chars_sql(char_class: str) -> str:
    return (
        f"length(regexp_replace(found.value, {sql.literal(f'[^{char_class}]+')}, ''))"
    )


def _cue(keywords: str) -> str:
    """Build a SQL predicate that checks for a keyword shortly before the candidate, with no digits in between."""
    return _rlike_sql(
        "found.before", rf"(?<!\p{{L}})(?:{keywords})(?!\p{{L}})[^0-9\n]{{0,16}}\z"
    )


# SQL feature expressions over the candidate struct ``found`` and its ``digits``.
FEATURES = {
    **{
        f"is_{generator.judged_kind}": f"found.generator = {i}"
        for i, generator in enumerate(GENERATORS)
    },
    "length": "length(found.value)",
    "digits": "length(digits)",
    "digit_share": "length(digits) / length(found.value)",
    "capitals": _count_chars_sql("A-Z"),
    "small_letters": _count_chars_sql("a-z"),
    "colons": _count_chars_sql(":"),
    "separators": _count_chars_sql(" ./-"),
    "passes_luhn": _IS_CARD,
    "passes_mod_97": _IS_IBAN,
    "all_hex": _rlike_sql("found.value", r"\A[0-9a-f-]++\z"),
    "date_shape": _rlike_sql(
        "found.value",
        r"\A(?:19|20)[0-9]{2}-(?:[01][0-9]-[0-3][0-9]|(?:19|20)[0-9]{2}\z)",
    ),
    "phone_shape": _rlike_sql("found.value", r"\A[0-9]{3}-[0-9]{3}-[0-9]{4}\z"),
    "identity_shape": _rlike_sql("found.value", r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"),
    "key_prefix": _rlike_sql(
        "found.value", r"\A(?:AKIA|ASIA|AIza|gh[opsu]_|sk[-_]|xox[abp]-|eyJ)"
    ),
    "assigned": _rlike_sql("found.before", r"""[=:] ?["']?\z"""),
    "inside_word": _rlike_sql("found.before", r"[\w+]\z")
    + " OR "
    + _rlike_sql("found.after", r"\A\w"),
    "has_unit": _rlike_sql("found.after", r"\A ?(?:%|€|kg|km|ms|eur|usd|bytes|people)"),
    **{f"{name}_cue": _cue(keywords) for name, keywords in CONTEXT_PATTERNS.items()},
}


def candidates(text_sql: str, projection_sql: str) -> str:
    """Build a SQL array that evaluates ``projection_sql`` for each candidate in ``text_sql``, ordered by start offset.

    ``projection_sql`` may use ``FEATURES`` and ``certain()``. The ``found`` struct holds ``start`` and ``stop`` in code
    points, ``byte_start`` and ``byte_stop``, the ``generator`` index, the matched ``value`` and its context.
    """
    candidates_sql = f"sort_array(concat({', '.join(_matches(i, generator) for i, generator in enumerate(GENERATORS))}))"
    element_sql = bind(
        projection_sql, digits="regexp_replace(found.value, '[^0-9]+', '')"
    )
    return bind(
        f"transform({candidates_sql}, found -> {element_sql})",
        body=f"coalesce({text_sql}, '')",
        has_digit=_rlike_sql("body", "[0-9]"),
    )


def certain() -> str:
    """Build SQL that returns a candidate's kind if its format alone identifies it as PII, and null otherwise."""
    cases = (
        f"WHEN found.generator = {generator_idx} AND {generator.certain} THEN '{generator.kind}'"
        for generator_idx, generator in enumerate(GENERATORS)
        if generator.kind
    )
    return f"CASE {' '.join(cases)} END"


def _matches(generator_idx: int, generator: CandidateGenerator) -> str:
    """Build a SQL array of one generator's matches, with their offsets and context.

    Spark does not return match offsets, so they are computed as prefix sums of the match and gap lengths.
    """
    pattern = sql.literal(generator.pattern)
    candidate_struct = struct_of(
        start="stops[n] - length(value)",
        generator=str(generator_idx),
        stop="stops[n]",
        byte_start="byte_stops[n] - octet_length(value)",
        byte_stop="byte_stops[n]",
        value="value",
        before=f"lower(right(gaps[n], {CONTEXT_CHARS}))",
        after=f"lower(left(gaps[n + 1], {CONTEXT_CHARS}))",
    )
    candidates_sql = bind(
        f"transform(matches, (value, n) -> {candidate_struct})",
        gaps=f"split(body, {pattern})",
        stops=prefix_scan(
            "transform(matches, (value, n) -> length(gaps[n]) + length(value))",
            "{} + {}",
        ),
        byte_stops=prefix_scan(
            "transform(matches, (value, n) -> octet_length(gaps[n]) + octet_length(value))",
            "{} + {}",
        ),
    )
    matches_sql = (
        f"if({generator.needs}, regexp_extract_all(body, {pattern}, 0), array())"
    )
    return bind(
        f"if(size(matches) > 0, {candidates_sql}, array())", matches=matches_sql
    )

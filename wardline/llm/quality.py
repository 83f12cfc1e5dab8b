"""Threshold-based text quality rules, compiled into a single projection of built-in functions."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import sql
from wardline.llm.expressions import bind, struct_of
from wardline.llm.frames import with_struct_fields
from wardline.llm.words import WORD_PATTERN


class QualityRule(NamedTuple):
    """A text passes if its ``measure``, one of ``COUNTS`` or ``RATIOS``, lies within the inclusive bounds."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repetitive", "repeat_word_ratio", most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "mean_word_length", least=3, most=12),
    QualityRule("symbols", "symbol_ratio", most=0.1),
    QualityRule("few_letters", "letter_ratio", least=0.5),
    QualityRule("shouting", "capital_ratio", most=0.5),
    QualityRule("few_stop_words", "stop_word_ratio", least=0.02),
    QualityRule("repeated_lines", "dup_line_ratio", most=0.5),
    QualityRule("bullet_list", "bullet_line_ratio", most=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_ratio", most=0.3),
)

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from have not or".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch".split(),
    "es": "de la que el en y a los del se las por un para con no una su al es lo como".split(),
    "fr": "de la le et les des en un du une que est pour qui dans à par pas au sur avec".split(),
}


def _length_without(pattern: str) -> str:
    return f"length(regexp_replace(body, {sql.literal(pattern)}, ''))"


# Sorting makes a text's identical word trigrams adjacent.
_TRIGRAM = struct_of(gram="concat_ws(' ', words[i], words[i + 1], third)", i="i")
_SORTED_TRIGRAMS = (
    f"sort_array(transform(slice(words, 3, size(words)), (third, i) -> {_TRIGRAM}))"
)
_REPEATED_TRIGRAMS = "filter(windows, (w, n) -> w.gram = get(windows, n - 1).gram OR w.gram = get(windows, n + 1).gram)"

# SQL expressions over a text's ``body``, ``words`` and ``lines`` (only lines that contain a word).
COUNTS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": _length_without("[^#*$%&|<>]+"),
    "n_letters": _length_without(r"[^\p{L}\p{M}]+"),
    "n_capitals": _length_without(r"\P{Lu}+"),
    "n_stop_words": "size(filter(words, word -> word IN (STOP_WORDS)))",
    "n_repeat_words": bind(
        f"size(array_distinct(flatten(transform({_REPEATED_TRIGRAMS}, w -> array(w.i, w.i + 1, w.i + 2)))))",
        windows=_SORTED_TRIGRAMS,
    ),
    "n_lines": "size(lines)",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 2) IN ('- ', '* ', '• ')))",
    "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
}
# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letter_ratio": ("n_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "n_letters"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNTS`` of each full ``text``, the names of its ``failed_rules``, and ``kept`` (true if none failed).

    Each row is evaluated independently, including duplicates, with no shuffle. A null text is treated as empty. An
    undefined metric never fails a rule: a ratio with a zero denominator, or the stop word count when ``lang`` is null,
    missing or has no stop word list. Other columns pass through unless an output column has the same name. Empty
    input produces empty output.
    """
    return with_struct_fields(docs, _build_quality_result(docs, rules, stop_words))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all columns unchanged."""
    return docs.where(_build_quality_result(docs, rules, stop_words)["kept"])


def _build_quality_result(
    docs: DataFrame,
    rules: Sequence[QualityRule],
    stop_words: Mapping[str, Sequence[str]],
) -> Column:
    # Language tags are often wrong, so match the stop words of every configured language.
    stop_word_forms = sorted(
        {
            form
            for words in stop_words.values()
            for word in words
            for form in (word, word.capitalize())
        }
    )
    stop_word_count_sql = COUNTS["n_stop_words"].replace(
        "STOP_WORDS", sql.literals(stop_word_forms) or "NULL"
    )
    is_supported_lang = (
        f"lang IN ({sql.literals(stop_words)})"
        if stop_words and "lang" in docs.columns
        else "false"
    )
    count_exprs = COUNTS | {
        "n_stop_words": f"if({is_supported_lang}, {stop_word_count_sql}, NULL)"
    }
    checks_sql = "".join(
        f", if({_rule_violation_sql(rule)}, {sql.literal(rule.name)}, NULL)"
        for rule in rules
    )
    result_sql = bind(
        struct_of(
            **{name: f"counts.{name}" for name in count_exprs},
            failed_rules="failed",
            kept="size(failed) = 0",
        ),
        body="coalesce(text, '')",
        words=f"regexp_extract_all(body, {sql.literal(WORD_PATTERN)}, 0)",
        lines=f"filter(split(body, '\\n'), line -> line RLIKE {sql.literal(WORD_PATTERN)})",
        counts=struct_of(
            **{name: f"bigint({expr})" for name, expr in count_exprs.items()}
        ),
        failed=f"array_compact(array(string(NULL){checks_sql}))",
    )
    return F.expr(result_sql)


def _rule_violation_sql(rule: QualityRule) -> str:
    if rule.measure in RATIOS:
        metric_sql = "try_divide(counts.{}, counts.{})".format(*RATIOS[rule.measure])
    elif rule.measure in COUNTS:
        metric_sql = f"counts.{rule.measure}"
    else:
        raise ValueError(
            f"rule {rule.name!r} names the unknown measure {rule.measure!r}"
        )
    bounds = [
        (op, bound)
        for op, bound in (("<", rule.least), (">", rule.most))
        if bound is not None
    ]
    if not bounds:
        raise ValueError(f"rule {rule.name!r} has no bound")
    return " OR ".join(
        f"{metric_sql} {op} {sql.literal(float(bound))}" for op, bound in bounds
    )

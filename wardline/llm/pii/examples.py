"""Synthetic training data for the default model: texts with labeled PII and hard negatives.

All numbers, addresses and keys are randomly generated; none come from real people.
"""

import string
from collections.abc import Callable, Sequence
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.draws import DEFAULT_SEED
from wardline.llm.pii.candidates import CONTEXT_PATTERNS

EXAMPLE_SCHEMA = "text string, spans array<struct<start: int, stop: int>>"

# Each of these placeholders in a shape is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "~": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}
_FILLER_WORDS = "the a of and we was to for with from please see here about in der und la de el que les über año".split()
_CONNECTORS = (" ", ": ", " is ", " number ", "=", ' = "', " no. ")


class _ItemTemplate(NamedTuple):
    """Template for a value in one of ``shapes``, preceded by a keyword from one of ``cues`` (None means no keyword)."""

    personal: bool
    cues: Sequence[str | None]
    shapes: Sequence[str]
    finish: Callable[[str], str] = str


def _with_luhn_digit(number: str) -> str:
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    return f"{number}{-total % 10}"


def _with_iban_digits(account: str) -> str:
    remainder = (
        int(
            "".join(
                str(int(char, 36))
                for char in (account[4:] + account[:4]).replace(" ", "")
            )
        )
        % 97
    )
    return f"{account[:2]}{98 - remainder:02d}{account[4:]}"


_PLAIN_NUMBERS = tuple("#" * length for length in range(7, 13))
_PHONES = ("###-###-####", "(###) ###-####", "###.###.####", "(0##) #### ####")
_GROUPED_NUMBERS = ("### ### ###", "0### #######", "0# ## ## ## ##", "###-####")
_CARDS = (
    "4##############",
    "5### #### #### ###",
    "4###.####.####.###",
    "37############",
    "###############",
)
_TOKENS = tuple(
    placeholder * length + "#"
    for placeholder in "%*"
    for length in (9, 12, 17, 23, 31, 39, 63)
)
_KEYS = (
    "AKIA" + "^" * 16,
    "ghp_" + "*" * 35 + "#",
    "sk-" + "*" * 31 + "#",
    "xoxb-##########-" + "*" * 24,
)

_ITEMS = (
    _ItemTemplate(True, ("phone", None), _PHONES),
    _ItemTemplate(
        True,
        ("phone",),
        (*_GROUPED_NUMBERS, *_PLAIN_NUMBERS, "+## ######", "+### #####"),
    ),
    _ItemTemplate(True, ("identity", None), ("###-##-####",)),
    _ItemTemplate(True, ("identity", "account"), _PLAIN_NUMBERS),
    _ItemTemplate(True, ("card", None, None), _CARDS, _with_luhn_digit),
    _ItemTemplate(True, ("card",), ("#### #### #### ####", "################")),
    _ItemTemplate(
        True,
        ("account", None),
        ("DE00 #### #### #### #### ##", "GB00WEST##############"),
        _with_iban_digits,
    ),
    _ItemTemplate(
        True,
        (None,),
        (
            "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%",
            "fe80::%%%%:%%%%:%%%",
            "2a0%:%%%%::%%%%",
        ),
    ),
    _ItemTemplate(True, ("secret",), _TOKENS),
    _ItemTemplate(True, ("secret",), (*_TOKENS, "~~~~~~##", "*~~~~~~####")),
    _ItemTemplate(True, ("secret", None, None), _KEYS),
    _ItemTemplate(
        True,
        (None,),
        (
            "~~~~ [at] ~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~~~.org",
            "~~~~~ AT ~~~~ DOT net",
        ),
    ),
    _ItemTemplate(
        False,
        ("harmless", None),
        (*_PLAIN_NUMBERS, *_GROUPED_NUMBERS, "978-#-###-#####-#"),
    ),
    _ItemTemplate(
        False, ("harmless",), (*_PHONES[:1], "#############", "################")
    ),
    _ItemTemplate(
        False,
        (None, None, *CONTEXT_PATTERNS),
        ("##", "###", "19##", "#####", "20##-0#-1#", "19##-20##", "##-##", "1#:3#:0#"),
    ),
    _ItemTemplate(
        False,
        ("harmless", None),
        ("#.##.3##.####", "##.#.1####.#", "+#.##", "+## ###", "# ### ###", "+####"),
    ),
    _ItemTemplate(
        False,
        (None,),
        ("################", "#### #### #### ####", "AB##################"),
    ),
    _ItemTemplate(
        False,
        ("harmless", None),
        ("%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%"),
    ),
    _ItemTemplate(
        False,
        ("harmless", None),
        (
            "~~~~~~##",
            "~~~~-####",
            "^^^-####-^^",
            "~~~/~~~~/20##/~~~~~",
            "~~~~_~~~~~~_v#",
        ),
    ),
)


def generate_examples(
    spark: SparkSession, count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``count`` short texts that mix a few synthetic values with filler words, labeled with their PII spans."""
    rng = Random(seed)
    return spark.createDataFrame(
        [_generate_example(rng) for _ in range(count)], EXAMPLE_SCHEMA
    )


def _generate_example(rng: Random) -> tuple[str, list[tuple[int, int]]]:
    text, spans = "", []
    for template in rng.choices(_ITEMS, k=rng.randint(1, 3)):
        cue = rng.choice(template.cues)
        text += "".join(
            f"{word} " for word in rng.choices(_FILLER_WORDS, k=rng.randint(1, 6))
        )
        text += (
            rng.choice(CONTEXT_PATTERNS[cue].split("|")) + rng.choice(_CONNECTORS)
            if cue
            else ""
        )
        value = template.finish(
            "".join(
                rng.choice(_ALPHABETS.get(char, char))
                for char in rng.choice(template.shapes)
            )
        )
        if template.personal:
            spans.append((len(text), len(text) + len(value)))
        text += value + rng.choice(
            (" ", ". ", ", ", '" ', "\n")
            if template.personal
            else (" ", ". ", " kg ", "% ")
        )
    return text, spans

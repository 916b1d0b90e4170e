"""Finding credentials in texts by their patterns and by their entropy, in SQL functions only.

A candidate is a long run of characters of one class, such as hex digits. A window slides over it,
and the Shannon entropy of the window follows from counts that change by one character in and one
out per step. One random-looking window is enough, so a key is found even with a long, dull prefix.
An allow list suppresses candidates that are known to be harmless.
"""

import math
from collections.abc import Sequence
from functools import partial
from string import ascii_letters, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arrays import number_array
from tillhouse.llm.spans import (
    let,
    find_matches,
    drop_nested_spans,
    placeholder,
    replace_spans,
)


class CharacterClass(NamedTuple):
    """An alphabet of keys, and the bits per character from which a window of it looks random."""

    alphabet: str
    least_bits: float


# Over 24 characters, about 99 in 100 random strings of each alphabet reach its limit.
WINDOW_SIZE = 24
CHARACTER_CLASSES = (
    CharacterClass(hexdigits, 3.0),
    CharacterClass(ascii_uppercase + digits, 3.55),
    CharacterClass(ascii_letters + digits + "+/_-", 3.9),
)

# Candidates that match one of these in full are harmless.
ALLOW_LIST = (
    # Plain numbers.
    r"[0-9]+",
    # Words, and names and paths that are made of words.
    r"(?:[A-Za-z][a-z]++|[A-Z]{2,}+(?![a-z0-9])|[/_+-]++(?:v?[0-9]{1,4}+(?![A-Za-z0-9]))?)++",
    # UUIDs.
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    # The integrity digests of web pages and lock files.
    r"sha(?:1|256|384|512)-.*",
    # Sample values and lists of an alphabet.
    r"(?i).*(?:example|placeholder|changeme|redacted|abcdefghij|0123456789).*",
)

# The forms that count as secrets whatever their entropy, and what a match must also end in.
_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]+""",
        r"""\A[^:=]*+[:=] *+["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", None),
    "hex": (r"[0-9a-f]{24,}", None),
}
PATTERN_KINDS = tuple(_PATTERNS)
SECRET_KINDS = (*PATTERN_KINDS, "entropy")


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    window: int = WINDOW_SIZE,
    allow_list: Sequence[str] = ALLOW_LIST,
    text: str = "text",
) -> DataFrame:
    """Add the ``secrets`` of each whole text: spans with their ``kind``, by start and then kind.

    Each of the ``KINDS`` is searched for on its own, so their spans may overlap. An ``entropy``
    span has the ``bits`` of its best window; the allow list applies to these spans only. A null or
    empty text has none. All rows stay, repeated ones too, and a column of that name is replaced.
    """
    return docs.withColumn("secrets", _secret_spans(text, classes, window, allow_list))


def redact_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    window: int = WINDOW_SIZE,
    allow_list: Sequence[str] = ALLOW_LIST,
    text: str = "text",
) -> DataFrame:
    """Put a mark such as ``[ASSIGN]`` in place of what ``find_secrets`` finds. Null stays null."""
    spans = _secret_spans(text, classes, window, allow_list)
    return docs.withColumn(
        text, let(spans, lambda s: replace_spans(F.col(text), s, placeholder))
    )


def highest_entropy(value: Column, alphabet: str, window: int) -> Column:
    """The most bits per character in any window of a string of the alphabet, no shorter than that.

    With a count c per symbol, the entropy is log2(window) - sum(c * log2(c)) / window. Only two
    counts change in a step, so the sum is corrected from a table instead of being taken again.
    """
    costs = [0.0, *(count * math.log2(count) for count in range(1, window + 2))]
    growth = number_array(
        (more - less for less, more in zip(costs, costs[1:])), "double"
    )

    def slide(state: Column, move: Column) -> Column:
        counts = state["counts"]
        enters = move["enters"]
        leaves = move["leaves"]
        gained = F.get(growth, F.get(counts, enters))
        lost = F.zeroifnull(F.get(growth, F.get(counts, leaves) - 1))
        total = state["total"] + F.when(enters == leaves, 0.0).otherwise(gained - lost)
        moved = F.transform(
            counts,
            lambda n, i: n + (i == enters).cast("int") - (i == leaves).cast("int"),
        )
        least = F.least(state["least"], F.when(move["is_full"], total))
        return F.struct(
            moved.alias("counts"), total.alias("total"), least.alias("least")
        )

    def moves(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: F.struct(
                symbol.alias("enters"),
                F.coalesce(F.get(symbols, i - window), F.lit(-1)).alias("leaves"),
                (i >= window - 1).alias("is_full"),
            ),
        )

    symbols = F.transform(
        F.split(value, ""), lambda each: F.instr(F.lit(alphabet), each) - 1
    )
    empty = F.struct(
        F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(math.inf).alias("least"),
    )
    return (
        math.log2(window)
        - F.aggregate(let(symbols, moves), empty, slide)["least"] / window
    )


def _secret_spans(
    column: str,
    classes: Sequence[CharacterClass],
    window: int,
    allow_list: Sequence[str],
) -> Column:
    text = F.coalesce(column, F.lit(""))
    by_pattern = (
        _pattern_spans(text, kind, *_PATTERNS[kind]) for kind in PATTERN_KINDS
    )

    # Most texts have no run long enough for any class, and one pass over them settles that.
    any_class = _build_run_pattern("".join(each.alphabet for each in classes), window)
    by_entropy = let(
        F.when(text.rlike(any_class), text).otherwise(""),
        lambda rest: F.concat(
            *(_high_entropy_spans(rest, each, window, allow_list) for each in classes)
        ),
    )
    ordered = F.sort_array(F.concat(*by_pattern, drop_nested_spans(by_entropy)))
    return F.transform(ordered, lambda span: span.dropFields("rank"))


def _pattern_spans(text: Column, kind: str, pattern: str, check: str | None) -> Column:
    found = find_matches(text, pattern)
    if check:
        found = F.filter(found, lambda match: match["value"].rlike(check))
    return F.transform(
        found, lambda match: _build_span(match, kind, F.lit(None).cast("double"))
    )


def _high_entropy_spans(
    text: Column, characters: CharacterClass, window: int, allow_list: Sequence[str]
) -> Column:
    allowed = rf"\A(?:{'|'.join(f'(?:{pattern})' for pattern in allow_list)})\z"
    entropy = partial(highest_entropy, alphabet=characters.alphabet, window=window)
    candidates = find_matches(text, _build_run_pattern(characters.alphabet, window))
    suspects = F.filter(candidates, lambda match: ~match["value"].rlike(allowed))
    spans = F.transform(
        suspects, lambda match: _build_span(match, "entropy", entropy(match["value"]))
    )
    return F.filter(spans, lambda span: span["bits"] >= characters.least_bits)


def _build_run_pattern(alphabet: str, least: int) -> str:
    """A pattern for whole runs of the alphabet's characters."""
    listed = "".join(
        each if each.isalnum() else f"\\{each}" for each in sorted(set(alphabet))
    )
    return f"(?<![{listed}])[{listed}]{{{least},}}+"


def _build_span(match: Column, kind: str, bits: Column) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(SECRET_KINDS.index(kind)).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        bits.alias("bits"),
    )

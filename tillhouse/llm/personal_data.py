"""Detect and redact PII: e-mail addresses, IP addresses, card numbers and phone numbers.

Permissive regexes generate candidates, which may overlap and are often false positives. Boosted
trees score each one on its format and surrounding text, and a calibrated threshold per kind selects
those to redact. A candidate that is in a standard format and passes that format's validation is
*certain*, and is selected regardless of its score. The trees are compiled to SQL, so detection is
a single expression in the scan, with no Python on executors and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import InputError
from tillhouse.llm.annotated_examples import generate_synthetic_examples
from tillhouse.llm.boosting import BoostedTrees, find_min_cost_threshold
from tillhouse.llm.spans import (
    let,
    find_matches,
    drop_nested_spans,
    placeholder,
    replace_spans,
)
from tillhouse.operators.frames import literal_rows

PII_KINDS = ("email", "ip", "card", "phone")

_EXAMPLE_TYPES = {
    "text": "string",
    "spans": "array<struct<kind: string, start: int, end: int>>",
}

# SQL expressions over a candidate struct ``c``.
_DIGIT_COUNT = "regexp_count(c.value, '[0-9]')"
_PASSES_LUHN = f"""{_DIGIT_COUNT} BETWEEN 13 AND 19 AND aggregate(
    transform(
        reverse(regexp_extract_all(c.value, '[0-9]', 0)),
        (digit, i) -> IF(i % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit >= '5'))),
    0, (total, term) -> total + term) % 10 = 0"""
_OCTET_PATTERN = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"
_HAS_VALID_OCTETS = rf"c.value RLIKE r'\A(?:{_OCTET_PATTERN}(?:[^0-9]++|\z))++\z'"


class _CandidateGenerator(NamedTuple):
    """A candidate regex. Texts are prefiltered on ``hint``, a pattern that every match contains."""

    hint: str
    kind: str
    pattern: str
    certain_if: str = "false"


# The local part matches only from its first character and quantifiers are possessive, so long runs
# match in linear time without growing the stack.
_EMAIL_LOCAL_PART = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_DOMAIN_LABEL = r"[A-Za-z0-9-]++"
_OBFUSCATED_AT = r"[\[({](?i:at)[\])}]"
_ANY_DOT = r"(?:\.| ?[\[({](?i:dot|\.)[\])}] ?| (?i:dot) )"
_HEX_GROUP = r"[0-9A-Fa-f]{1,4}+"
_AREA_CODE = r"(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-]?)"
_GENERATORS = (
    _CandidateGenerator(
        "@",
        "email",
        rf"{_EMAIL_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        "true",
    ),
    _CandidateGenerator(
        "@",
        "email",
        rf"{_EMAIL_LOCAL_PART} ?@ ?{_DOMAIN_LABEL}(?:{_ANY_DOT}{_DOMAIN_LABEL})++",
    ),
    _CandidateGenerator(
        _OBFUSCATED_AT,
        "email",
        rf"{_EMAIL_LOCAL_PART} ?{_OBFUSCATED_AT} ?{_DOMAIN_LABEL}(?:{_ANY_DOT}{_DOMAIN_LABEL})++",
    ),
    _CandidateGenerator(
        " (?i:dot) ",
        "email",
        rf"{_EMAIL_LOCAL_PART} (?i:at) {_DOMAIN_LABEL}(?: (?i:dot) {_DOMAIN_LABEL})++",
    ),
    _CandidateGenerator(
        "[0-9]", "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _HAS_VALID_OCTETS
    ),
    _CandidateGenerator(
        "[0-9]", "ip", r"(?<![0-9])[0-9]{1,3}+(?:(?:\.|\[\.\])[0-9]{1,3}+){3}"
    ),
    _CandidateGenerator(
        "[0-9]",
        "ip",
        rf"(?<![\w:])(?=[A-Fa-f:]{{0,9}}[0-9]){_HEX_GROUP}(?:::?{_HEX_GROUP}){{1,7}}+",
    ),
    _CandidateGenerator(
        "[0-9]",
        "card",
        r"\d(?:[ -]?\d){12,}+",
        f"{_DIGIT_COUNT} >= 16 AND {_PASSES_LUHN}",
    ),
    _CandidateGenerator("[0-9]", "card", r"\d{13,}+"),
    _CandidateGenerator(
        "[0-9]", "card", r"(?<![\d-])\d{4}([ .-])(?:\d{6}\1\d{4,5}|\d{4}(?:\1\d{4}){2})"
    ),
    _CandidateGenerator(
        "[0-9]", "phone", r"\+\d[ ().0-9-]+\d", f"{_DIGIT_COUNT} BETWEEN 8 AND 15"
    ),
    _CandidateGenerator(
        "[0-9]", "phone", rf"(?<!\d)(?:{_AREA_CODE})?\d{{3}}[ .-]?\d{{4}}(?!\d)"
    ),
    _CandidateGenerator("[0-9]", "phone", r"(?<!\d)[+0]\d(?:[ ./-]?\d){8,11}(?!\d)"),
)

# Keywords that typically precede each kind of PII, and those that precede non-PII numbers.
_CONTEXT_KEYWORDS = {
    "email": "mail|write|contact|reach|correo|courriel",
    "ip": r"\bip|host|client|server|addr",
    "card": "card|visa|amex|credit|debit|karte|carte|tarjeta",
    "phone": r"phone|call|\bt[eé]l|mobil|cell|fax",
}
_NON_PII_KEYWORDS = (
    r"order|invoice|tracking|serial|\bpart|isbn|\bref|ticket|version|\bsku"
)
_TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|ch|eu"

_KIND_KEYWORD_CASES = " ".join(
    rf"WHEN '{kind}' THEN c.before RLIKE r'(?i)(?:{keywords})\D*\z'"
    for kind, keywords in _CONTEXT_KEYWORDS.items()
)
_SEPARATOR_CHARS = {
    "spaces": " ",
    "dots": ".",
    "dashes": "-",
    "colons": ":",
    "brackets": r"(\[{",
}

# Integer or boolean SQL features of a candidate ``c``. The one-hot kind features must come first.
_FEATURES = {
    **{f"is_{kind}": f"c.kind = '{kind}'" for kind in PII_KINDS},
    "characters": "length(c.value)",
    "digits": _DIGIT_COUNT,
    "digit_groups": "regexp_count(c.value, '[0-9]+')",
    "first_group": "length(regexp_extract(c.value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(c.value), '[0-9]+', 0))",
    "first_character": "least(ascii(c.value), ascii('A'))",
    **{
        name: f"regexp_count(c.value, r'[{chars}]')"
        for name, chars in _SEPARATOR_CHARS.items()
    },
    "passes_luhn": _PASSES_LUHN,
    "parts_fit_a_byte": _HAS_VALID_OCTETS,
    "ends_in_domain": rf"c.value RLIKE r'(?i)\b(?:{_TOP_LEVEL_DOMAINS})\z'",
    "has_year": r"c.value RLIKE r'\b(?:19|20)[0-9]{2}\b'",
    "joined_before": r"c.before RLIKE r'(?:[\w#$+]|\w[./:-])\z'",
    "joined_after": r"c.after RLIKE r'\A[./:-]?\w'",
    "number_before": r"c.before RLIKE r'[0-9)] \z'",
    "number_after": r"c.after RLIKE r'\A [0-9]'",
    "own_cue": f"CASE c.kind {_KIND_KEYWORD_CASES} END",
    "harmless_cue": rf"c.before RLIKE r'(?i)(?:{_NON_PII_KEYWORDS})[^0-9]{{0,12}}\z'",
}


@dataclass(frozen=True)
class PiiDetector:
    """Calibrated boosted trees with a minimum probability threshold for each kind of PII."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        sample_rows: int = 50_000,
        num_trees: int = 40,
        depth: int = 5,
        false_negative_cost: float = 2.0,
    ) -> PiiDetector:
        """Train on ``text`` and its complete labelled ``spans`` (``kind``, ``start``, ``end``).

        At most ``sample_rows`` candidates are collected to the driver. Candidates from a third of
        the texts are held out to calibrate probabilities and tune the thresholds.
        ``false_negative_cost`` is the cost of a false negative relative to a false positive.
        """
        label_sql = "exists(spans, s -> s.kind = c.kind AND s.start = c.start AND s.end = c.end)"
        exprs = [f"{label_sql} IS TRUE", "pmod(text_hash, 3) = 0", *_FEATURES.values()]
        candidates = examples.select(
            "spans", "text", F.explode(_extract_candidates("text")).alias("c")
        )
        candidates = candidates.selectExpr("spans", "xxhash64(text) AS text_hash", "c")
        sample = candidates.orderBy(F.xxhash64("text_hash", "c")).limit(sample_rows)
        rows = sample.selectExpr(*(f"int({expr})" for expr in exprs)).collect()
        matrix = np.array(rows, np.int64).reshape(-1, len(exprs))
        labels, held_out, features = matrix[:, 0] == 1, matrix[:, 1] == 1, matrix[:, 2:]
        if len(set(zip(labels, held_out))) < 4:
            raise InputError(
                "the examples need more true and false candidates to learn from"
            )

        model = BoostedTrees.fit(
            features[~held_out], labels[~held_out], num_trees, depth
        )
        features, labels = features[held_out], labels[held_out]
        model = model.calibrated(features, labels)
        probabilities = model.chances(features)
        thresholds = {
            kind: find_min_cost_threshold(
                probabilities[is_kind], labels[is_kind], false_negative_cost
            )
            for kind, is_kind in zip(PII_KINDS, features.T == 1)
        }
        return cls(model, thresholds)

    @classmethod
    def default(cls, spark: SparkSession, examples: int = 3000) -> PiiDetector:
        """Train a detector on the given number of examples from ``generate_synthetic_examples``."""
        return cls.train(
            literal_rows(spark, _EXAMPLE_TYPES, generate_synthetic_examples(examples))
        )


def find_personal_data(
    docs: DataFrame, detector: PiiDetector, text_column: str = "text"
) -> DataFrame:
    """Add a ``personal_data`` column of spans with ``kind``, ``chance`` and ``is_certain``.

    Each text is scanned in full, and spans are sorted by kind, then start. Certain spans are always
    included; others must meet their threshold and not be nested in a selected span. Null or empty
    text has no spans. All rows are kept, including duplicates, and an existing ``personal_data``
    column is overwritten.
    """
    row = F.col("row").withField("personal_data", F.col("spans"))
    return _with_spans(docs, detector, text_column).select(F.inline(F.array(row)))


def redact_personal_data(
    docs: DataFrame, detector: PiiDetector, text_column: str = "text"
) -> DataFrame:
    """Replace ``find_personal_data`` spans with placeholders like ``[EMAIL]``, preserving nulls."""
    redacted = replace_spans(F.col("text"), F.col("spans"), placeholder)
    row = F.col("row").withField(f"`{text_column}`", redacted)
    return _with_spans(docs, detector, text_column).select(F.inline(F.array(row)))


def _with_spans(docs: DataFrame, detector: PiiDetector, text_column: str) -> DataFrame:
    """Return each document as a ``row`` struct, along with its ``text`` and selected ``spans``."""
    features_sql = ", ".join(f"int({sql}) AS {name}" for name, sql in _FEATURES.items())
    model_sql = detector.trees.sql([f"f.{name}" for name in _FEATURES])
    certainty_cases = " ".join(
        f"WHEN {i} THEN {generator.certain_if}"
        for i, generator in enumerate(_GENERATORS)
    )
    thresholds_sql = ", ".join(
        f"'{kind}', {threshold}D" for kind, threshold in detector.thresholds.items()
    )
    accepted = F.expr(f"""filter(
        transform(candidates, c -> struct(
            CASE c.generator {certainty_cases} END AS is_certain,
            transform(array(struct({features_sql})), f -> {model_sql})[0] AS chance,
            c.kind AS kind, c.start AS start, c.end AS end)),
        span -> span.is_certain OR span.chance >= map({thresholds_sql})[span.kind])""")

    def select_spans(spans: Column) -> Column:
        certain = F.filter(spans, lambda span: span["is_certain"])
        predicted = F.filter(drop_nested_spans(spans), lambda span: ~span["is_certain"])
        return F.sort_array(F.transform(F.concat(certain, predicted), add_sort_key))[
            "span"
        ]

    def add_sort_key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(PII_KINDS)), span["kind"])
        return F.struct(rank, span["start"], span["end"], span.alias("span"))

    return (
        docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
        .withColumn("candidates", _extract_candidates("text"))
        .withColumn("spans", let(F.sort_array(accepted, asc=False), select_spans))
    )


@cache
def _extract_candidates(column: str) -> Column:
    """Return all generators' matches in a text column, tagged with ``kind`` and ``generator``."""

    def run_generator(text: Column, generator: _CandidateGenerator) -> Column:
        kind = F.lit(generator.kind)
        generator_idx = F.lit(_GENERATORS.index(generator))
        return F.transform(
            find_matches(text, generator.pattern),
            lambda match: match.withField("kind", kind).withField(
                "generator", generator_idx
            ),
        )

    def run_with_prefilter(hint: str, generators: list[_CandidateGenerator]) -> Column:
        texts = F.when(F.col(column).rlike(hint), F.array(column)).otherwise(F.array())
        return F.transform(
            texts, lambda text: F.concat(*(run_generator(text, g) for g in generators))
        )

    by_hint = groupby(_GENERATORS, key=lambda generator: generator.hint)
    return F.flatten(
        F.concat(
            *(
                run_with_prefilter(hint, list(generators))
                for hint, generators in by_hint
            )
        )
    )

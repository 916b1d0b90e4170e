"""Synthetic sentences with PII and hard negatives, used as the default training set.

If you have your own annotated texts, train on those instead.
"""

import random
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

# Template placeholders: 9 is a digit, 8 a digit from 2 to 9, x a hex digit, A an uppercase letter,
# w a word, b a number up to 255, y a year, m a month, d a day and t a top-level domain. Text between
# two "=" is literal.
_PLACEHOLDER_GENERATORS: dict[str, Callable[[random.Random], object]] = {
    "9": lambda rng: rng.choice(digits),
    "8": lambda rng: rng.choice(digits[2:]),
    "x": lambda rng: rng.choice("0123456789abcdef"),
    "A": lambda rng: rng.choice(ascii_uppercase),
    "w": lambda rng: "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9))),
    "b": lambda rng: rng.randint(0, rng.choice((20, 255, 255, 255))),
    "y": lambda rng: rng.randint(1950, 2030),
    "m": lambda rng: f"{rng.randint(1, 12):02}",
    "d": lambda rng: f"{rng.randint(1, 28):02}",
    "t": lambda rng: rng.choice(("com", "org", "net", "edu", "de", "fr", "es", "io")),
}

# For each kind of PII: its value templates, and the context keywords that can precede a value.
_PII_TEMPLATES = {
    "email": (
        "w@w.t|w.w99@w9.w.t|w_w@w-w.t|w =[at]= w =[dot]= t|w=(at)=w.t|w.w ={at}= w.t|w @ w.t"
        "|w =at= w =dot= t|w99 =AT= w =DOT= t",
        "write to|email:|mail me:|contact|correo|courriel",
    ),
    "ip": (
        "b.b.b.b|b.b.b.b|b[.]b[.]b[.]b|b.b.b[.]b|2001:xxx:xxxx:xxxx:xxxx:xx:xxxx:xxxx"
        "|2a0x:xxxx::xxx:x",
        "from host|ip|client|server|logged in from address",
    ),
    "card": (
        "4999999999999999|4999 9999 9999 9999|5199-9999-9999-9999|5499999999999999|379999999999999"
        "|3499 999999 99999|4999999999999|4999.9999.9999.9999|6011 9999 9999 9999|3699 999999 9999",
        "card|paid by visa|amex|credit card number:|Karte|tarjeta",
    ),
    "phone": (
        "+1 (899) 899-9999|(899) 899-9999|899-899-9999|899.899.9999|1-899-899-9999|+44 89 9999 9999"
        "|+49 89 89999999|+33 8 99 99 99 99|089 9999 9999|08 99 99 99 99|0899/8999999|+34899999999",
        "call|phone:|tel.|my mobile is|fax|Telefon|teléfono",
    ),
}

# Templates that count as PII only after a context keyword of their kind.
_CONTEXT_REQUIRED_TEMPLATES = {"phone": "8998999999|899 899 9999|899-9999|08999999999"}

# Templates that are never PII, and templates that only a preceding keyword marks as non-PII.
_HARD_NEGATIVE_TEMPLATES = (
    "y-m-d|d.m.y|m/d/y|y-y|d:d:d|y-m-d d:d|d m y|ymd|16999999999|1699999999999|8999999999|89999999"
    "|=978=9999999999|=978=-9-99-999999-9|9999999999999999|99999999999999999999|y y y y|899-9999"
    "|899 999 999|8.999.999|99.999999|0.99999999|89 99 99 99 99 99 99|9 9 9 9 9 9 9 9 9 9 9 9 9 9"
    "|xx:xx:xx:xx:xx:xx|899.899.99.999|9.9.9999.99|AA-899-899-9999|#8999999999|$8999999.99"
    "|w =at the dot= w|w =at= w =dot= w|w @ 9.99|x::x|xxxx4999999999999xxxx|+899999"
)
_NEGATIVE_CONTEXT_TEMPLATES = (
    "4999999999999|899-899-9999|089 9999 9999|8998999999|379999999999999|899.899.9999"
)
_NEGATIVE_CONTEXT_KEYWORDS = (
    "order|invoice no.|tracking number|serial:|part|ISBN|ref|ticket|version"
)

Example = tuple[str, list[dict]]


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate texts annotated with the ``kind``, ``start`` and ``end`` of every PII span."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def _generate_example(rng: random.Random) -> Example:
    text = _fill_template(rng, "|w |w w w |w w, |w. w w: |w w (|w\n")
    spans = []
    for _ in range(rng.choice((1, 1, 2, 3))):
        kind = rng.choice([*_PII_TEMPLATES, None, None, None])
        has_context = rng.random() < 0.35
        templates, keywords = _PII_TEMPLATES.get(
            kind, (_HARD_NEGATIVE_TEMPLATES, _NEGATIVE_CONTEXT_KEYWORDS)
        )
        if has_context:
            text += f"{rng.choice(keywords.split('|'))} "
            templates = rng.choice(
                (
                    templates,
                    (
                        _CONTEXT_REQUIRED_TEMPLATES.get(kind, templates)
                        if kind
                        else _NEGATIVE_CONTEXT_TEMPLATES
                    ),
                )
            )
        value = _fill_template(rng, templates)
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += _with_check_digit(value) if kind == "card" else value
        text += _fill_template(rng, " | |, |. w w ")
    return text + _fill_template(rng, "|w|w w w."), spans


def _fill_template(rng: random.Random, templates: str) -> str:
    parts = rng.choice(templates.split("|")).split("=")
    parts[::2] = (
        "".join(
            (
                str(_PLACEHOLDER_GENERATORS[char](rng))
                if char in _PLACEHOLDER_GENERATORS
                else char
            )
            for char in part
        )
        for part in parts[::2]
    )
    return "".join(parts)


def _with_check_digit(number: str) -> str:
    payload = [int(char) for char in reversed(number[:-1]) if char.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in payload[::2]) + sum(
        payload[1::2]
    )
    return f"{number[:-1]}{-luhn_sum % 10}"

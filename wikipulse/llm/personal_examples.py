"""Short labelled texts with personal data in forms that no fixed pattern takes.

All names and numbers are invented. Every text comes with its true spans: addresses without
a dot or spelled out, phone numbers without a country code, long IP addresses and card
numbers with unusual separators. Dates, amounts, order numbers and the like are outside.
"""

from __future__ import annotations

import random

_FORMS = {
    "email": ["{w}@{w}", "{w}.{w}@{w}", "{w}{9}@{w}", "{w} at {w} dot {t}", "{w} [at] {w} [dot] {t}", "{w} (at) {w} (dot) {t}", "{w}[at]{w}.{t}", "{w}(at){w}.{t}", "{w}@{w}.{t}"],
    "phone": ["{999}-{999}-{9999}", "({999}) {999}-{9999}", "{999} {999} {9999}", "{999}.{999}.{9999}", "0{99} {9999999}", "0{999}/{999999}", "0{999} {999999}", "00{99} {99} {9999999}",
              "0{9} {99} {99} {99} {99}", "+{9} {999} {999} {9999}"],
    "ip": ["2001:db8:{x}:{x}::{9}", "fe80::{x}:{x}:{x}:{x}", "2001:{x}:{x}:{x}:{x}:{x}:{x}:{x}", "10.{99}.{9}.{99}"],
    "card": ["{c}.{c}.{c}.{c}", "{c}/{c}/{c}/{c}", "{c} {c} {c} {c}", "{c}_{c}_{c}_{c}"],
}
_BEFORE = {"email": ["write to", "mail", "email:", "contact", "from", ""], "phone": ["call", "tel.", "phone:", "fax", "mobile", "dial", ""],
           "ip": ["from host", "server", "ip", ""], "card": ["card", "paid with", "charge", ""]}
_PLAIN = ["{999} items", "in 19{99}", "{9}.{9}.20{99}", "20{99}-0{9}-1{9}", "1{9}:{99} pm", "version {9}.{99}.{9}", "order {99999999}", "order {9999999999}", "no. {999} {9999}",
          "{99},{999} people", "€ {99}.{99}", "pages {99}-{999}", "19{99}-19{99}", "isbn 978-{9}-{99}-{999999}-{9}", "#{99999}", "@ {9} pm", "we met at {w}", "a red dot on {w}",
          "at {w} the dot {w} fades", "look at {w}", "{9} {99} {999} {99}", "{99}%", "{999} {999} {999} euros", "room {999}", "{w} @ {w}", "id {9999999999999999}"]


def _luhn_card(rng: random.Random) -> list[str]:
    digits = [4, *(rng.randrange(10) for _ in range(14))]
    total = sum(d * 2 - 9 * (d > 4) if i % 2 == 0 else d for i, d in enumerate(digits))
    number = "".join(map(str, [*digits, -total % 10]))
    return [number[k:k + 4] for k in range(0, 16, 4)]


def _filled(rng: random.Random, form: str) -> str:
    card, out = _luhn_card(rng), ""
    for k, part in enumerate(form.replace("}", "{").split("{")):
        if k % 2 == 0:
            out += part
        elif part == "w":
            out += "".join(rng.choice(("ba", "el", "jo", "ri", "st", "um", "ne", "ka")) for _ in range(rng.randint(1, 4)))
        elif part == "t":
            out += rng.choice(("org", "com", "net", "de", "example"))
        elif part == "x":
            out += f"{rng.randrange(1, 1 << 16):x}"
        elif part == "c":
            out += card.pop(0)
        else:
            out += str(rng.randrange(1, 10)) + "".join(str(rng.randrange(10)) for _ in part[1:])
    return out


def labelled_examples(count: int = 900, seed: int = 1) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """``count`` texts, each with its spans as kind, start and end."""
    rng = random.Random(seed)
    examples = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            text += _filled(rng, "{w} " * rng.randint(0, 4))
            if rng.random() < 0.5:
                text += _filled(rng, rng.choice(_PLAIN))
            else:
                kind = rng.choice(("email", "phone", "email", "phone", "ip", "card"))
                text += f"{rng.choice(_BEFORE[kind])} ".lstrip()
                value = _filled(rng, rng.choice(_FORMS[kind]))
                start = len(text) + value.startswith("(")
                text += value
                spans.append((kind, start, len(text)))
            text += rng.choice((" ", ", ", ". ", " or ", " and "))
            text += _filled(rng, "{w} " * rng.randint(0, 4))
        examples.append((text, spans))
    return examples

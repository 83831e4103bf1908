"""Synthetic annotated examples that train the PII model on cases the regex patterns don't cover.

Each example is a line of filler text around one or two phrases. A phrase is either a PII value in a typical context,
or a hard negative that resembles PII, such as a version, price, date or title.
"""

from __future__ import annotations

import random
import re
import string

from stormledger.llm.semi_crf import Example, Span, luhn_sum

# Template syntax: # is a digit, ^ an uppercase letter, {word} or {Word} a random word, and {name} a value listed below.
_PLACEHOLDER_VALUES = {
    "given": "Ana Anna Carlos David Elena Emma Fatima Hans James Jean John Laura Li Maria Marie Omar Paul Priya Sarah",
    "road": "Avenue Ave Boulevard Court Drive Lane Road Rd Street Way",
    "month": "January February March April May June July August September October November December",
    "domain": "com de edu es fr io net org",
    "common": "a and at be by de der die dot el en for from in is it la le of on that the this to und was with",
    "thing": "Act Committee Edition Foundation Guide Institute License Manual Museum Public Report Software University",
}
# Maps each PII kind to (value templates, context templates). The value replaces the underscore in the context.
_PII_TEMPLATES = {
    "email": (
        "{word}@{word}.{domain}|{word}.{word}@{word}.{domain}|{word}##@{word}-{word}.{domain}|"
        "{Word}_{word}@{word}.{word}.{domain}|{word}.##@{word}#.{word}.{domain}|{word} at {word} dot {domain}|"
        "{word} [at] {word} [dot] {domain}|{word}(at){word}(dot){domain}|{word} @ {word}.{domain}|"
        "{word} AT {word} DOT {domain}",
        "_|_|_|write to _|email: _|contact _|<_>",
    ),
    "phone": (
        "+# (###) ###-####|+## ## #### ####|+###########|(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##",
        "_|_|call _|phone: _|Tel. _|fax _|reach me at _",
    ),
    "ip": (
        "1##.1##.#.##|##.#.#.#|1##.##.1##.1##|##.1##.##.##|#.##.1##.#|1##[.]1##[.]#[.]##",
        "_|_|from _|IP _|host _",
    ),
    "card": (
        "################|#### #### #### ####|####.####.####.####|#### ###### #####",
        "_|card _|Visa _",
    ),
    "name": (
        "{given} {Word}|{given} {Word}|{Word} {Word}|{given} ^. {Word}|{Word} {Word}-{Word}|^^^^ ^^^^^",
        "Mr. _|Mrs. _|Ms. _|Dr. _|Prof. _|Dear _,|my name is _|Name: _|signed by _|patient _|Herr _|Frau _|Madame _|"
        "Señor _",
    ),
    "address": (
        "### {Word} {road}|## {Word} {Word} {road}|#### {Word} {road}, {Word}, ^^ #####|# {Word} {road}, Apt ##",
        "_|lives at _|Address: _|ship to _",
    ),
    "national_id": ("###-##-####", "_|SSN _|SSN: _|social security number _"),
    "bank_account": (
        "^^## #### #### #### #### ##|^^####################|^^## ^^^^ #### #### #### ##",
        "_|IBAN _",
    ),
    "birth_date": (
        "##/##/19##|19##-##-##|## {month} 19##|{month} #, 19##|##.##.19##",
        "born on _|born _|DOB: _|date of birth: _",
    ),
}
_NON_PII_TEMPLATES = (
    "version #.#|Version #.#.|v#.##.#|#.#.#|version #.|$###.##|##%|#,###,###|page ###|pages ###-###|19##-20##|in 19##|"
    "##:##|##:##:##|order ########|item #####|ISBN ###-#-##-######-#|##########|#|##|### {word}|"
    "##/##/20##|on 19##-##-##|## {month} 19##|since {month} #, 20##|on ##.##.19##|^^ ^^-^^ #.#|^^^^#^^##^^^#^|"
    "{word}=#{word}##{word}###|{word}.{word}|{word}.{domain}|@{word}|{word} {Word}|{word} {Word} {Word}|{word} {Word}|"
    "{Word} {Word} {Word} {Word} {Word}|the {Word} {thing}|the ^^^ {Word} {thing} {thing}|{word}, {Word} {word}|"
    "by {Word} {word}|is {Word} {Word}|###.###.###.###.###|# # ## # ###|{Word}. {Word} {Word}|"
    "{word}. {Word} {Word}|{Word}: {Word} {Word}|{common} {Word} {Word}"
)
_SYLLABLES = [
    consonant + vowel
    for consonant in "bcdfghklmnprstvwz"
    for vowel in ("a", "e", "i", "o", "u", "an", "er")
]


def generate_synthetic_examples(
    num_examples: int = 3000, seed: int = 0
) -> list[Example]:
    """Generate annotated training examples. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(num_examples)]


def _generate_example(rng: random.Random) -> Example:
    text, spans = _generate_filler(rng), []
    for _ in range(rng.randint(1, 2)):
        if rng.random() < 0.5:
            kind = rng.choice(list(_PII_TEMPLATES))
            value, context = (
                _render_random_template(rng, templates)
                for templates in _PII_TEMPLATES[kind]
            )
            start = len(text) + context.index("_")
            spans.append(Span(kind, start, start + len(value)))
            text += context.replace(
                "_", _with_checksum(value, 0) if kind == "card" else value
            )
        else:
            text += _generate_non_pii(rng)
        text += rng.choice((" ", " ", " ", ", ", ". ", "! ", " | ")) + _generate_filler(
            rng
        )
    return text.rstrip(), spans


def _generate_non_pii(rng: random.Random) -> str:
    """Generate a hard negative: a PII look-alike, hex digest, Luhn-invalid number, or menu- or spam-like word list."""
    draw = rng.random()
    if draw < 0.72:
        return _render_random_template(rng, _NON_PII_TEMPLATES)
    if draw < 0.79:
        return (
            _render_random_template(rng, '|{word}=|{word} = "')
            + rng.randbytes(rng.randint(5, 14)).hex()
        )
    if draw < 0.87:
        return _with_checksum(
            _render_random_template(rng, "################|#### #### #### ####"),
            rng.randint(1, 9),
        )
    templates = "{Word} |{Word} |{Word}, |{Word}. |{common} "
    items = [
        _render_random_template(rng, templates) * rng.choice((1, 1, 6))
        for _ in range(3)
    ]
    return "".join(items).rstrip()


def _with_checksum(number: str, remainder: int) -> str:
    partial_sum = luhn_sum("".join(filter(str.isdigit, number[:-1])) + "0")
    return f"{number[:-1]}{(remainder - partial_sum) % 10}"


def _generate_filler(rng: random.Random) -> str:
    templates = "{word} |{word} |{common} |{common} |{word}. {Word} "
    return "".join(
        _render_random_template(rng, templates) for _ in range(rng.randint(0, 3))
    )


def _render_random_template(rng: random.Random, templates: str) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[1] in _PLACEHOLDER_VALUES:
            return rng.choice(_PLACEHOLDER_VALUES[match[1]].split())
        if match[1]:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            return word.capitalize() if match[1] == "Word" else word
        return rng.choice(string.digits if match[0] == "#" else string.ascii_uppercase)

    return re.sub(r"\{(\w+)\}|[#^]", fill_placeholder, rng.choice(templates.split("|")))

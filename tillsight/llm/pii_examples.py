"""Distant supervision for corpora without labelled spans.

Random values in the common formats of each PII kind are inserted between corpus words, along with
hard negatives that only resemble PII. All values are synthetic.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from tillsight.llm.pii_patterns import KINDS, Span, luhn_sum

# Placeholders: 9 is a digit; <o> an octet (0-255); <w> a word; <t> a top-level domain; <h:n>, <a:n>
# and <u:n> are n hexadecimal, alphanumeric and uppercase alphanumeric characters; <l:n>, <c:n> and
# <s:n> are n mixed-case, uppercase and lowercase letters.
VALUE_TEMPLATES = {
    "email": (
        "<w>@<w>.<t>",
        "<w>.<w>@<w>.<t>",
        "<w>99@<w>.<w>.<t>",
        "<w>_<w>@<w>-<w>.<t>",
        "<w>.99@<w>9.<w>.<t>",
        "<w> at <w> dot <t>",
        "<w>.<w> at <w> dot <t>",
        "<w> [at] <w> [dot] <t>",
        "<w>(at)<w>(dot)<t>",
        "<w> @ <w>.<t>",
    ),
    "ip": (
        "<o>.<o>.<o>.<o>",
        "<o>[.]<o>[.]<o>[.]<o>",
        "<h:4>:<h:4>:<h:3>:<h:4>:<h:4>:<h:2>:<h:4>:<h:4>",
        "2001:<h:3>:<h:4>::<h:4>:<h:4>",
    ),
    "card": (
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "3999 999999 99999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+9-999-999-9999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "09 99 99 99 99",
        "099 9999 9999",
    ),
    "ssn": ("999-99-9999",),
    "secret": (
        "<h:32>",
        "<h:40>",
        "<a:24>",
        "<a:40>",
        "<u:20>",
        "<u:40>",
        "sk-<a:32>",
        "ghp_<a:36>",
        "<l:24>",
        "<l:40>",
        "<c:20>",
        "sk-<l:32>",
        "ghp_<l:36>",
        "<l:12>",
        "<s:24>",
        "<s:9>",
    ),
    None: (
        "9",
        "99",
        "1999",
        "999999",
        "9999999999",
        "9.9",
        "9.9.99",
        "99.99",
        "9,999,999",
        "99%",
        "$999.99",
        "1999-2099",
        "2099-09-19",
        "19/09/2099",
        "19.09.2099",
        "19:39:59",
        "2099-09-19 19:39",
        "(1999)",
        "99 999 9999 9",
        "9.9 99.9 9.99",
        "399.<o>.499.<o>",
        "9.9.9.9.9",
        "978-9-99-999999-9",
        "9999999999999999",
        "9999 9999 9999 9999",
        "<w>9",
        "<w>999<w>",
        "<h:7>",
        "<u:10>",
        "@<w>",
        "<w> dot <w>",
        "at 99 <w>",
        "<w>9.<w>.<t>",
        "https://<w>.<t>/<w>/9999",
        "<c:1><s:22>",
        "<c:1><s:9><c:1><s:12><c:1><s:9>",
        "token = <w>",
        "key=<w>",
        "secret: <w>",
        "bearer <w>",
    ),
}

# Common context cues that precede a value of each kind.
CONTEXT_TEMPLATES = {
    "email": ("email {}", "contact: {}", "mailto:{}", "<{}>", "write to {}"),
    "ip": ("ip {}", "host: {}", "from {}", "server {}"),
    "card": ("card {}", "visa: {}", "card number {}"),
    "phone": ("call {}", "tel. {}", "phone: {}", "fax {}"),
    "ssn": ("ssn {}", "SSN: {}", "social security {}"),
    "secret": (
        'token = "{}"',
        "api_key={}",
        "secret: {}",
        "password = '{}'",
        "Bearer {}",
    ),
    None: (
        "order {}",
        "version {}",
        "page {}",
        "ISBN {}",
        "commit {}",
        "checksum: {}",
        'id = "{}"',
    ),
}

# These are secrets only after a secret cue; elsewhere they are ordinary digests, ids or words.
_AMBIGUOUS_TEMPLATES = ("<h:32>", "<h:40>", "<l:12>", "<s:24>")
# A template that resembles an ordinary word, and the contexts in which it is still a secret.
_PLAIN_SECRET_TEMPLATE = "<s:9>"
_PLAIN_SECRET_CONTEXTS = (
    'token = "{}"',
    "password = '{}'",
    'password="{}"',
    "password={}",
    "password: {}",
)
# Oversample secrets, which have about twice as many templates to cover as the other kinds.
_SAMPLED_KINDS = (*KINDS, "secret")
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk")
_FALLBACK_WORDS = (
    "the",
    "people",
    "said",
    "would",
    "garden",
    "before",
    "and",
    "river",
    "of",
    "Maria",
)
_ENDINGS = ("", "", "", "", ".", ",", ";", "!", "?", ")", "**", " |")
_CHARSETS = {
    "h": "0123456789abcdef",
    "a": string.ascii_letters + string.digits,
    "u": string.ascii_uppercase + string.digits,
    "l": string.ascii_letters,
    "c": string.ascii_uppercase,
    "s": string.ascii_lowercase,
}


def make_example(words: Sequence[str], rng: random.Random) -> tuple[str, list[Span]]:
    """Return a line with one or two synthetic values among ``words``, and its PII spans."""
    words = [*words, rng.choice(_FALLBACK_WORDS)]
    line, spans = "", []
    for _ in range(rng.choice((1, 1, 2))):
        kind = rng.choice(_SAMPLED_KINDS) if rng.random() < 0.55 else None
        template = rng.choice(
            VALUE_TEMPLATES[kind] + (() if kind else _AMBIGUOUS_TEMPLATES)
        )
        use_context = rng.random() < 0.3 or (
            kind == "secret"
            and template in (*_AMBIGUOUS_TEMPLATES, _PLAIN_SECRET_TEMPLATE)
        )
        contexts = (
            _PLAIN_SECRET_CONTEXTS
            if template == _PLAIN_SECRET_TEMPLATE
            else CONTEXT_TEMPLATES[kind]
        )
        prefix, suffix = (rng.choice(contexts) if use_context else "{}").split("{}")
        value = _fill_template(template, words, rng)
        if template in VALUE_TEMPLATES["card"]:
            value = _with_check_digit(value, 0 if kind else rng.randint(1, 9))
        line += " ".join([*rng.choices(words, k=rng.randint(0, 3)), prefix])
        spans += [(kind, len(line), len(line) + len(value))] if kind else []
        line += f"{value}{suffix}{rng.choice(_ENDINGS)} "
    return line + " ".join(rng.choices(words, k=rng.randint(0, 3))), spans


def _fill_template(template: str, words: Sequence[str], rng: random.Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        match placeholder[0].strip("<>").split(":"):
            case ["9"]:
                return str(rng.randrange(10))
            case ["o"]:
                return str(rng.randrange(256))
            case ["t"]:
                return rng.choice(_TOP_LEVEL_DOMAINS)
            case [charset, count]:
                return "".join(rng.choices(_CHARSETS[charset], k=int(count)))
        return "".join(filter(str.isalpha, rng.choice(words))).lower() or "mail"

    return re.sub("9|<[^>]+>", fill_placeholder, template)


def _with_check_digit(number: str, remainder: int) -> str:
    """Replace the last digit of ``number`` so its Luhn sum modulo 10 equals ``remainder``."""
    digits = re.sub("[^0-9]", "", number)
    return f"{number[:-1]}{(remainder - luhn_sum(digits[:-1] + '0')) % 10}"

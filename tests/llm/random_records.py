"""Texts with labeled PII and hard negatives. All names, numbers, addresses and keys are synthetic."""

import random
import string

from oddspulse.llm.pii_gazetteers import FAMILY_NAMES, GIVEN_NAMES, PLACEHOLDERS
from tests.llm.support import prose

# Sentence templates for each PII and hard-negative kind. Several contain no context keyword that a labeler recognizes.
SENTENCE_TEMPLATES = {
    "name": [
        "Dear {}, thanks",
        "we met Dr. {} there",
        "my name is {} and",
        "interviewed {} who said",
        "with {} today",
    ],
    "place": ["located in {} near", "trains from {} are", "visit {} soon"],
    "phone": ["call {} now", "phone: {}", "ring {} tonight"],
    "amount": ["a total of {} units", "order {} has shipped"],
    "card": ["my card {} was", "it ends {} as"],
    "tracking": ["tracking number {} for", "parcel {} is"],
    "iban": ["IBAN {} please", "send it to {} by"],
    "national_id": ["SSN {} was", "filed under {} in"],
    "secret": ['api_key = "{}"', "Bearer {}", "the password is {} for"],
    "digest": ["commit {} fixed", "see {} for"],
    "password": [
        'password = "{}"',
        "DB_PASS={}",
        "das Kennwort ist {} und",
        "redis://admin:{}@cache/0",
    ],
    "blank": ['password = "{}"', "DB_PASS={}", "password: {}"],
    "private_key": ["sign with {} and"],
    "birth_date": ["born on {} in", "DOB: {}"],
    "date": ["published {} by", "we met on {} at"],
    "address": ["lives at {} since", "go to {} and"],
    "email": ["write to {} soon", "or {} if"],
    "ip": ["login from {} failed", "seen at {} twice"],
}
HARD_NEGATIVE_KINDS = {"place", "amount", "tracking", "digest", "blank", "date"}


def record(seed: int) -> tuple[str, set[tuple[str, int, int]]]:
    """Generate a text and its ground-truth PII spans as (kind, start, end)."""
    rng, text, spans = random.Random(seed), "", set()
    for kind in rng.choices(list(SENTENCE_TEMPLATES), k=3):
        prefix, suffix = rng.choice(SENTENCE_TEMPLATES[kind]).split("{}")
        text += f"{prose(rng.getrandbits(32), 6)} {prefix}"
        value = _random_value(kind, rng)
        spans |= (
            set()
            if kind in HARD_NEGATIVE_KINDS
            else {(kind, len(text), len(text) + len(value))}
        )
        text += f"{value}{suffix}\n"
    return text, spans


def _random_value(kind: str, rng: random.Random) -> str:
    def fill_digits(pattern: str) -> str:
        return "".join(
            rng.choice("12345678") if char == "#" else char for char in pattern
        )

    def random_word(gazetteer: frozenset[str] = frozenset()) -> str:
        use_gazetteer = gazetteer and rng.random() < 0.5
        return (
            rng.choice(sorted(gazetteer))
            if use_gazetteer
            else prose(rng.getrandbits(32), 1)
        ).capitalize()

    account = fill_digits("#" * 18)
    values_by_kind = {
        "name": [f"{random_word(GIVEN_NAMES)} {random_word(FAMILY_NAMES)}"],
        "place": [
            f"{random_word()} {random_word()}",
            f"{random_word(GIVEN_NAMES)} River",
            f"New {random_word()}",
        ],
        "phone": [
            fill_digits(pattern)
            for pattern in ("(###) ###-####", "###-###-####", "0## ########")
        ],
        "amount": [
            fill_digits(pattern) for pattern in ("### ### ###", "##.###.###.###")
        ],
        "card": [fill_digits("4### #### #### ####"), fill_digits("5" * 2 + "#" * 14)],
        "tracking": [fill_digits("9" + "#" * 13), fill_digits("#" * 12)],
        "iban": [f"DE{98 - int(account + '131400') % 97:02d}{account}"],
        "national_id": [fill_digits("1##-##-####")],
        "secret": [
            prefix + "".join(rng.choices(string.ascii_letters, k=28)) + "7"
            for prefix in ("", "ghp_")
        ],
        "digest": [f"a{rng.getrandbits(156):039x}"],
        "password": [
            random_word() + fill_digits(pattern) for pattern in ("###", "#!#", "_####")
        ]
        + [random_word().lower() + "fish"],
        "blank": [
            "${DB_PASS}",
            "********",
            "<your password>",
            "getpass()",
            *sorted(PLACEHOLDERS),
        ],
        "private_key": [
            f"-----BEGIN PRIVATE KEY-----\nMII{rng.getrandbits(244):061x}\n-----END PRIVATE KEY-----"
        ],
        "birth_date": [fill_digits("19##-0#-1#"), fill_digits("1# March 19##")],
        "date": [fill_digits("201#-0#-1#"), fill_digits("1# March 201#")],
        "address": [
            f"{fill_digits('###')} {random_word()} Street",
            f"{random_word()}straße {fill_digits('##')}",
        ],
        "email": [
            fill_digits("user##@example.org"),
            fill_digits("user## [at] example [dot] com"),
        ],
        "ip": [fill_digits("10.#.##.1##"), fill_digits("2001:db8:####::#")],
    }
    return rng.choice(values_by_kind[kind])

"""Candidate PII span extraction and the labeling functions (labelers) that vote on each span.

The patterns deliberately favor recall. The four *base* kinds also have a validation check, and a span that passes it
is treated as PII regardless of the votes. Every search runs in time linear in the text length.
"""

import ipaddress
import re
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import cached_property

from oddspulse.llm import pii_gazetteers as lists

Span = tuple[int, int]
Finder = Callable[[str], Iterator[Span]]
Check = Callable[["Candidate"], object]

CONTEXT_CHARS = 48
CUE_WORDS = 4
WORD = re.compile(r"[^\W\d_]+")
NON_DIGIT = re.compile("[^0-9]")
# Line prefilter: all kinds except names and private keys need one of these characters. Only private keys span lines.
TRIGGER = re.compile(r"[0-9@\[(=:]")

# Latin letters, including accented forms.
_UPPER, _LOWER = (
    "".join(filter(has_case, map(chr, range(0x250))))
    for has_case in (str.isupper, str.islower)
)
_CAPITALISED = f"[{_UPPER}][{_LOWER}]{{1,30}}+"
_CAPITALS = f"[{_UPPER}]{{2,30}}+(?:-[{_UPPER}]{{2,30}}+)?"
_STREET = "|".join(sorted(lists.STREET_WORDS))
_NAME_PART = rf"(?:[{_UPPER}]\.\ )?(?:[OD]'|Mc)?{_CAPITALISED}(?:-{_CAPITALISED})?"
_PARTICLES = rf"(?:{_CAPITALISED} )?(?:(?:{'|'.join(sorted(lists.PARTICLES))}) ){{1,2}}"
_HOST_CHARS = f"{_UPPER}{_LOWER}0-9-"
_PASSWORD_WORD = "|".join(sorted(lists.PASSWORD_WORDS))
# Private key lines may be separated by escaped line breaks, as in JSON.
_BREAK = r"(?:\s|\\[nr])++"
_BASE64 = "[A-Za-z0-9+/=]"
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"

EMAIL_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]++")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
OBFUSCATED_EMAIL = r"(?<![\w.+-])[\w.+-]++ ?[\[(](?i:at)[\])] ?[\w-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[\w-]++)++"
ACCENTED_EMAIL = re.compile(
    rf"(?<![._%+{_HOST_CHARS}])[._%+{_HOST_CHARS}]++@[{_HOST_CHARS}]++(?:\.[{_HOST_CHARS}]++)++"
)
IP_V4 = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
IP_V6 = r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
DIGIT_RUN = r"[0-9](?:[ -]?[0-9]){11,}+"
INTERNATIONAL_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
NATIONAL_PHONE = (
    r"(?<![\w+.,/-])(?![0-9]++(?:\.[0-9]++){3}(?!\.[0-9]))(?:1[ .-])?"
    r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}(?![\w-])"
)
COMMON_PHONE_FORMAT = (
    r"\+.*|(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0[1-9].{9,}"
)
DIGITS_ONLY_PHONE = r"(?<![\w+.,/-])[0-9]{10,11}(?![\w-]|[.,][0-9])"
IBAN = (
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2}|[A-Z0-9]{1,3})?\b"
)
NATIONAL_ID = r"(?<![\w.-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
TOKEN = r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{20,}+={0,2}"
PASSWORD_ASSIGNMENT = (
    rf"""(?:(?<![a-z])|(?=[A-Z]))(?i:{_PASSWORD_WORD})["']?(?: ?(?:=>|:=|[=:]) ?| (?:es|est|is|ist):? )["']?"""
    r"""((?<=")[^"\n]{4,128}+(?=")|(?<=')[^'\n]{4,128}+(?=')|[^\s"'&,;=][^\s"'&,;]{2,126}[^\s"'&,;.)])"""
)
PASSWORD_IN_URL = r"://[^\s:/@]*+:([^\s/@]++)@"
# Matches variables, template placeholders, function calls, masked values and tokens (which are a separate kind).
NON_PASSWORD = re.compile(
    rf"[$%][A-Z_]++%?|(?:[$%]?[{{(]|<|[A-Za-z_.]++[(\[]).*|(.)\1++|{TOKEN}"
)
PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:{_BREAK}(?:{_BASE64}{{16,}}+|[A-Za-z-]++: [^\n\\]*+))++"
    rf"(?:(?:{_BREAK}{_BASE64}++){{0,2}}{_BREAK}-----END {_KEY_LABEL})?"
)
DATE = (
    r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
    r"|[0-9]{1,2}\.? (?:de )?[^\W\d_]{3,10} (?:de )?[0-9]{4}|[A-Z][a-z]{2,8} [0-9]{1,2}, [0-9]{4})\b"
)
ADDRESS = (
    rf"\b(?:[0-9]{{1,5}},? (?:(?:{_STREET}) (?:de la |de |du |des )?)?{_CAPITALISED}(?: {_CAPITALISED}){{0,3}}"
    rf"|(?i:{_STREET}) (?:de la |del |de )?{_CAPITALISED}(?: {_CAPITALISED})?,? [0-9]{{1,4}}"
    rf"|[{_UPPER}][{_LOWER}]{{2,30}}(?:allee|gasse|platz|strasse|straße|weg) [0-9]{{1,4}}[a-z]?)\b"
)
CAPITALISED_RUN = re.compile(
    rf"[{_UPPER}](?<!\w.)[{_LOWER}]{{1,30}}+(?:-{_CAPITALISED})?(?: {_NAME_PART}){{1,4}}\b"
)
AFTER_SHORT_TITLE = re.compile(
    rf"(?:Dr|Mme|Mrs?|Ms|Prof|Sra?)\. ((?:{_PARTICLES})?{_NAME_PART})\b(?![ -][{_UPPER}])"
)
BEFORE_PARTICLES = re.compile(
    rf"[{_UPPER}](?<!\w.)[{_LOWER}]{{1,30}}+(?= ({_PARTICLES}{_NAME_PART})\b)"
)
# Two-word names as written in forms or registers: one or both words in uppercase, or separated by a comma.
NAME_IN_FORM = re.compile(
    rf"[{_UPPER}](?<![\w-].)(?:[{_UPPER}-]{{1,40}}+(?=(,? (?:{_CAPITALS}|{_CAPITALISED}))\b)"
    rf"|[{_LOWER}]{{1,30}}+(?=(, {_CAPITALISED}(?! {_CAPITALISED})| {_CAPITALS})\b))"
)


@dataclass
class Candidate:
    """A candidate PII span [start, end) in a text, with offsets in code points."""

    kind: "Kind"
    text: str
    start: int
    end: int
    is_base: bool = False

    @cached_property
    def value(self) -> str:
        return self.text[self.start : self.end]

    @cached_property
    def digits(self) -> str:
        return NON_DIGIT.sub("", self.value)

    @cached_property
    def words(self) -> list[str]:
        return WORD.findall(self.value.lower()) or [""]

    @cached_property
    def before(self) -> list[str]:
        """Up to `CUE_WORDS` words preceding the span, nearest first."""
        return WORD.findall(
            self.text[max(self.start - CONTEXT_CHARS, 0) : self.start].lower()
        )[::-1][:CUE_WORDS]

    @cached_property
    def after(self) -> list[str]:
        return WORD.findall(self.text[self.end : self.end + CONTEXT_CHARS].lower())[
            :CUE_WORDS
        ]

    @cached_property
    def votes(self) -> int:
        """Vote bitmask, with bit j set if the kind's labeler j fires."""
        return sum(
            1 << bit
            for bit, labeler in enumerate(self.kind.labelers)
            if labeler.speaks(self)
        )


@dataclass(frozen=True)
class Labeler:
    """A "regex", "gazetteer" or "context" labeling function that either votes with a fixed polarity or abstains."""

    family: str
    name: str
    speaks: Check
    votes_for: bool = True


@dataclass(frozen=True)
class Kind:
    """A PII entity type. All spans must pass `plausible`; those from the first finder that pass `base` are always PII."""

    name: str
    finders: tuple[Finder, ...]
    labelers: tuple[Labeler, ...]
    base: Check = lambda candidate: False
    plausible: Check = lambda candidate: True
    needs_trigger: bool = True


def _regex_finder(pattern: str, group: int = 0) -> Finder:
    compiled = re.compile(pattern)
    return lambda text: (match.span(group) for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[Span]:
    """Yield leftmost non-overlapping email spans, matching backwards from the @ to avoid rescanning long words."""
    min_start = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        local_part = EMAIL_LOCAL_PART.match(text[min_start : domain.start()][::-1])
        if local_part:
            yield domain.start() - local_part.end(), domain.end()
        min_start = domain.end() if local_part else domain.start()


def _find_accented_emails(text: str) -> Iterator[Span]:
    """Find email addresses with accented characters, which `_find_emails` truncates or misses."""
    return (
        match.span()
        for match in ACCENTED_EMAIL.finditer(text if "@" in text else "")
        if not match[0].isascii()
    )


def _find_names(text: str) -> Iterator[Span]:
    """Find runs of capitalized words, excluding leading titles and greetings, and single names after a title."""
    for run in CAPITALISED_RUN.finditer(text):
        start = run.start()
        for word in run[0].lower().split()[:-1]:
            if word not in lists.TITLES and word not in lists.LEADING_STOPWORDS:
                break
            start += len(word) + 1
        yield start, run.end()
    yield from (match.span(1) for match in AFTER_SHORT_TITLE.finditer(text))


def _find_names_with_particles(text: str) -> Iterator[Span]:
    """Find names with particles. Require a leading given name or title, since particles also join other capitalized words."""
    for match in BEFORE_PARTICLES.finditer(text):
        if match[0].lower() in lists.GIVEN_NAMES:
            yield match.start(), match.end(1)
        elif match[0].lower() in lists.TITLES:
            yield match.span(1)


def _find_names_in_forms(text: str) -> Iterator[Span]:
    return (
        (match.start(), match.end(match.lastindex))
        for match in NAME_IN_FORM.finditer(text)
    )


def _matches_pattern(pattern: str) -> Check:
    compiled = re.compile(pattern)
    return lambda candidate: compiled.fullmatch(candidate.value)


def _follows(words: Collection[str], within: int = CUE_WORDS) -> Check:
    return lambda candidate: any(word in words for word in candidate.before[:within])


def _has_word(words: Collection[str], word_slice: slice = slice(None)) -> Check:
    return lambda candidate: any(word in words for word in candidate.words[word_slice])


def _has_digits(min_digits: int, max_digits: int) -> Check:
    return lambda candidate: min_digits <= len(candidate.digits) <= max_digits


def _passes_luhn(candidate: Candidate) -> bool:
    digits = list(map(int, reversed(candidate.digits)))
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _has_valid_octets(candidate: Candidate) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.value.split("."))
    return ":" not in candidate.value and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _is_routable(candidate: Candidate) -> bool:
    try:
        address = ipaddress.ip_address(candidate.value)
    except ValueError:
        return False
    return not (address.is_loopback or address.is_unspecified or address.is_multicast)


def _is_plausible_phone(candidate: Candidate) -> bool:
    """Require 9 to 15 digits, plus a context keyword for unformatted numbers, which are usually IDs or timestamps."""
    return 9 <= len(candidate.digits) <= 15 and (
        not candidate.value.isdigit() or _cue_labeler("phone").speaks(candidate)
    )


def _passes_mod_97(candidate: Candidate) -> bool:
    iban = candidate.value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _has_iban_length(candidate: Candidate) -> bool:
    return lists.IBAN_LENGTHS.get(candidate.value[:2].lower()) == len(
        candidate.value.replace(" ", "")
    )


def _has_street_word(candidate: Candidate) -> bool:
    suffixes = tuple(word for word in lists.STREET_WORDS if len(word) > 4) + ("weg",)
    is_street_word_only = (
        len(candidate.words) == 1 and candidate.words[0] in lists.STREET_WORDS
    )
    return not is_street_word_only and any(
        word in lists.STREET_WORDS or word.endswith(suffixes)
        for word in candidate.words
    )


def _has_given_name(candidate: Candidate) -> bool:
    return candidate.words[-1 if "," in candidate.value else 0] in lists.GIVEN_NAMES


def _has_family_name(candidate: Candidate) -> bool:
    return candidate.words[0 if "," in candidate.value else -1] in lists.FAMILY_NAMES


def _is_plausible_name(candidate: Candidate) -> bool:
    """Require a title for single words, and two signals for form-style names, which resemble acronyms and lists."""
    previous_word = "".join(candidate.before[:1])
    if not NAME_IN_FORM.match(candidate.value):
        return len(candidate.words) > 1 or previous_word in lists.TITLES
    has_context_cue = (
        previous_word in lists.TITLES or previous_word in lists.CONTEXT_KEYWORDS["name"]
    )
    return (
        _has_given_name(candidate) + _has_family_name(candidate) + has_context_cue >= 2
    )


def _is_generic_number(candidate: Candidate) -> bool:
    """Check for an ungrouped number that fails the Luhn check and follows no card keyword.

    One in five long numbers has a card prefix, but even a mistyped card number is usually grouped or follows a keyword.
    """
    return (
        candidate.value.isdigit()
        and not _passes_luhn(candidate)
        and not _cue_labeler("card").speaks(candidate)
    )


def _is_placeholder(candidate: Candidate) -> bool:
    return not candidate.digits and any(
        word in lists.PLACEHOLDERS for word in candidate.words
    )


def _has_private_key_prefix(candidate: Candidate) -> bool:
    return any(
        line.startswith(lists.PRIVATE_KEY_PREFIXES)
        for line in re.split(_BREAK, candidate.value.lower())
    )


def _matches_context(before: str = "", after: str = "") -> Check:
    """Build a check that matches the text immediately before and after a span against the given patterns."""
    left = re.compile(rf"(?:{before})\Z")
    right = re.compile(after)
    return lambda c: left.search(
        c.text, max(c.start - CONTEXT_CHARS, 0), c.start
    ) and right.match(c.text, c.end)


def _cue_labeler(kind: str, within: int = CUE_WORDS) -> Labeler:
    return Labeler(
        "context", "announced", _follows(lists.CONTEXT_KEYWORDS[kind], within)
    )


_NON_PERSON_CUE_LABELER = Labeler(
    "context",
    "announced as a thing's",
    _follows(lists.NON_PII_ID_KEYWORDS, within=2),
    votes_for=False,
)

# This order breaks ties between spans with the same start offset.
KINDS = (
    Kind(
        "email",
        (_find_emails, _regex_finder(OBFUSCATED_EMAIL), _find_accented_emails),
        (
            Labeler(
                "regex", "ends in letters", _matches_pattern(r".*\W[A-Za-z]{2,10}")
            ),
            Labeler(
                "gazetteer",
                "known domain",
                _has_word(lists.TOP_LEVEL_DOMAINS, slice(-1, None)),
            ),
            Labeler(
                "gazetteer",
                "mail provider",
                _has_word(lists.MAIL_PROVIDERS, slice(1, None)),
            ),
            _cue_labeler("email"),
        ),
        base=lambda candidate: True,
    ),
    Kind(
        "ip",
        (_regex_finder(IP_V4), _regex_finder(IP_V6)),
        (
            Labeler("regex", "routable", _is_routable),
            _cue_labeler("ip"),
            _NON_PERSON_CUE_LABELER,
        ),
        base=_has_valid_octets,
        plausible=lambda candidate: _has_valid_octets(candidate)
        or "::" in candidate.value
        or len(candidate.value) > 17,
    ),
    Kind(
        "card",
        (_regex_finder(DIGIT_RUN),),
        (
            Labeler("regex", "check digit", _passes_luhn),
            Labeler(
                "regex",
                "printed groups",
                _matches_pattern(r"\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})"),
            ),
            Labeler(
                "gazetteer",
                "network",
                lambda c: len(c.digits) > 14
                and c.digits.startswith(lists.CARD_PREFIXES),
            ),
            _cue_labeler("card"),
            _NON_PERSON_CUE_LABELER,
            Labeler(
                "regex",
                "bare digits that fail the check",
                _is_generic_number,
                votes_for=False,
            ),
        ),
        base=_passes_luhn,
        plausible=_has_digits(12, 19),
    ),
    Kind(
        "phone",
        (
            _regex_finder(INTERNATIONAL_PHONE),
            _regex_finder(NATIONAL_PHONE),
            _regex_finder(DIGITS_ONLY_PHONE),
        ),
        (
            Labeler("regex", "usual layout", _matches_pattern(COMMON_PHONE_FORMAT)),
            _cue_labeler("phone"),
            _NON_PERSON_CUE_LABELER,
        ),
        base=lambda candidate: True,
        plausible=_is_plausible_phone,
    ),
    Kind(
        "iban",
        (_regex_finder(IBAN),),
        (
            Labeler("regex", "check digits", _passes_mod_97),
            Labeler("gazetteer", "length of its country", _has_iban_length),
            _cue_labeler("iban"),
            _NON_PERSON_CUE_LABELER,
        ),
    ),
    Kind(
        "national_id",
        (_regex_finder(NATIONAL_ID),),
        (
            Labeler(
                "regex",
                "issued range",
                _matches_pattern(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"),
            ),
            _cue_labeler("national_id"),
            _NON_PERSON_CUE_LABELER,
        ),
    ),
    Kind(
        "secret",
        (_regex_finder(TOKEN),),
        (
            Labeler(
                "gazetteer",
                "key prefix",
                lambda c: c.value.lower().startswith(lists.KEY_PREFIXES),
            ),
            Labeler(
                "regex",
                "readable",
                _matches_pattern(r".*?[a-z]{4}[_/-][a-z]{4}.*"),
                votes_for=False,
            ),
            Labeler(
                "context",
                "assigned in quotes",
                _matches_context(r"""[=:] ?["']""", r"""["']"""),
            ),
            _cue_labeler("secret", within=3),
            _NON_PERSON_CUE_LABELER,
        ),
    ),
    Kind(
        "password",
        (_regex_finder(PASSWORD_ASSIGNMENT, 1), _regex_finder(PASSWORD_IN_URL, 1)),
        (
            Labeler(
                "regex", "digit or sign", _matches_pattern(r".*?[0-9!#$%*+?@^~].*")
            ),
            Labeler(
                "context",
                "assigned",
                _matches_context(r"""["']|[A-Z]=""", r"""["'\s]|\Z"""),
            ),
            Labeler("context", "before a host", _matches_context(":", "@")),
            Labeler("gazetteer", "placeholder", _is_placeholder, votes_for=False),
        ),
        plausible=lambda candidate: not NON_PASSWORD.fullmatch(candidate.value),
    ),
    Kind(
        "private_key",
        (_regex_finder(PRIVATE_KEY),),
        (
            Labeler(
                "regex", "closed", lambda candidate: candidate.value.endswith("-----")
            ),
            Labeler("gazetteer", "usual encoding", _has_private_key_prefix),
            Labeler(
                "regex",
                "blanked",
                lambda candidate: "x" * 12 in candidate.value.lower(),
                votes_for=False,
            ),
        ),
        needs_trigger=False,
    ),
    Kind(
        "birth_date",
        (_regex_finder(DATE),),
        (
            _cue_labeler("birth_date"),
            Labeler(
                "regex",
                "long ago",
                _matches_pattern(r".*(?<!\d)(?:0\d|1[0-8])\d\d(?!\d).*"),
                votes_for=False,
            ),
            Labeler(
                "context",
                "announced as an event's",
                _follows(lists.EVENT_DATE_KEYWORDS, within=2),
                votes_for=False,
            ),
        ),
    ),
    Kind(
        "address",
        (_regex_finder(ADDRESS),),
        (
            Labeler("gazetteer", "street", _has_street_word),
            Labeler(
                "context",
                "postal code follows",
                _matches_context(after=r", (?:[^\W\d]{1,30},? ){0,3}[0-9]{5}\b"),
            ),
            _cue_labeler("address"),
        ),
    ),
    Kind(
        "name",
        (_find_names, _find_names_with_particles, _find_names_in_forms),
        (
            Labeler("gazetteer", "given name", _has_given_name),
            Labeler("gazetteer", "family name", _has_family_name),
            Labeler(
                "gazetteer",
                "not a person",
                _has_word(lists.NON_PERSON_WORDS),
                votes_for=False,
            ),
            Labeler("context", "title", _follows(lists.TITLES, within=1)),
            _cue_labeler("name", within=2),
        ),
        plausible=_is_plausible_name,
        needs_trigger=False,
    ),
)


def candidates(text: str) -> Iterator[Candidate]:
    """Yield all candidate PII spans, grouped by kind. Spans from different finders may overlap."""
    lines = list(_iter_trigger_lines(text))
    for kind in KINDS:
        for offset, segment in lines if kind.needs_trigger else [(0, text)]:
            for finder_index, finder in enumerate(kind.finders):
                for start, end in finder(segment):
                    if kind.plausible(
                        candidate := Candidate(kind, text, offset + start, offset + end)
                    ):
                        candidate.is_base = finder_index == 0 and bool(
                            kind.base(candidate)
                        )
                        yield candidate


def _iter_trigger_lines(text: str) -> Iterator[tuple[int, str]]:
    end = 0
    while trigger := TRIGGER.search(text, end):
        start = text.rfind("\n", 0, trigger.start()) + 1
        end = text.find("\n", trigger.start()) + 1 or len(text)
        yield start, text[start:end]

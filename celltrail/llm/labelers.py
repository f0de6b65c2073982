"""Candidate extraction and weak labelers for PII that format alone cannot identify.

Each entity kind has a permissive regex that finds candidate spans, and three labelers: a strict
regex, a gazetteer and the preceding context. Each votes 1 (PII), -1 (not PII) or 0 (abstain).
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from celltrail.llm.identifiers import Span, extract_digits, has_digit, passes_luhn

LABELERS = ("regex", "gazetteer", "context")
SHAPE_FEATURES = (
    "is_long",
    "has_digits",
    "has_mixed_case",
    "follows_separator",
    "starts_sentence",
)

#: Common given names and family names in English, German, French and Spanish.
GIVEN_NAMES = """
    alice ana andrew anna anne antonio barbara bob carlos carmen charles claire daniel david
    elizabeth emily emma francisco george hans jacques james jane javier jean jennifer jessica john
    josé joseph juan julia karen klaus laura linda lisa lucía luis manuel margaret maria maría marie
    mary matthew michael michel monika patricia paul peter pierre richard robert sabine sarah sophie
    stefan susan thomas ursula william wolfgang
"""
FAMILY_NAMES = """
    anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía
    gonzález hernández hoffmann jackson johnson jones leroy lópez martin martínez meyer miller moore
    moreau müller pérez rodríguez sánchez schmidt schneider smith taylor thompson wagner weber
    williams wilson
"""
#: Words indicating that a capitalised phrase is not a person's name.
NOT_NAMES = """
    the of and in on to for a an der die das und le la les el los general public license licence
    university college institute company corporation inc ltd gmbh foundation software version new
    united states north south east west street road avenue city river lake bank department
"""
#: Honorifics and other cue words that precede a name.
TITLES = "mr mrs ms dr prof herr frau mme señor señora"
NAME_CUES = f"{TITLES} name named dear signed patient"
#: The most common IBAN country codes.
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
#: Street suffixes used in English addresses.
STREET_SUFFIXES = "street st avenue ave road rd boulevard blvd lane ln drive dr court way place square"
#: Access key and token prefixes of widely used services.
KEY_PREFIXES = (
    "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- hf_ sk- sk_live_ xoxb- xoxp- eyJ"
)
#: Placeholder values that documentation uses instead of real secrets.
PLACEHOLDERS = (
    "example changeme placeholder redacted required none null true false your"
)

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 4
_LETTERS = re.compile(r"[^\W\d_]+")
_CAPITALISED = "[A-ZÀ-Þ][a-zß-ÿ]++"
_NAME_PART = f"(?:Ma?c|O['’])?{_CAPITALISED}(?:-{_CAPITALISED})?"

Labeler = Callable[[str], int]


def _fits(yes: str, no: str = "(?!)") -> Labeler:
    """Build a labeler that votes by which regex matches the full text; `no` takes precedence."""
    match_positive = re.compile(yes).fullmatch
    match_negative = re.compile(no).fullmatch
    return lambda text: -1 if match_negative(text) else 1 if match_positive(text) else 0


def _make_gazetteer_labeler(yes: str, no: str = "") -> Labeler:
    """Build a labeler that looks up the text's words in both lists; `no` takes precedence."""
    votes = dict.fromkeys(yes.split(), 1) | dict.fromkeys(no.split(), -1)
    return lambda text: min(
        filter(None, map(votes.get, _LETTERS.findall(text.lower()))), default=0
    )


def _make_context_labeler(yes: str, no: str = "") -> Labeler:
    """Build a labeler that votes by the nearest cue among the last `_CONTEXT_WORDS` words."""
    votes = dict.fromkeys(yes.split(), 1) | dict.fromkeys(no.split(), -1)

    def vote(text: str) -> int:
        nearest_first = _LETTERS.findall(text.lower())[: -_CONTEXT_WORDS - 1 : -1]
        return next(filter(None, map(votes.get, nearest_first)), 0)

    return vote


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


class _EntityKind(NamedTuple):
    name: str
    #: Candidate regex. The span is its last capture group, or the whole match if it has none.
    proposer: re.Pattern
    regex: Labeler
    gazetteer: Labeler
    context: Labeler
    #: Cheap prefilter that must accept every text containing a candidate.
    may_occur: Callable[[str], object] = has_digit
    #: Validation check. Candidates that fail it are dropped before labeling.
    is_possible: Callable[[str], bool] = bool
    #: Prefix to strip from a candidate and treat as context instead.
    opener: re.Pattern = re.compile("")


_NON_PII_NUMBER_CUES = (
    "order invoice isbn serial tracking part version build page sku ticket"
)
_SECRET_LABELERS = (
    _fits(
        r"(?=.*[0-9])(?=.*[A-Za-z]).{8,}|[A-Z]{20}", no=r"[^0-9A-Z]*|[0-9.,:/-]*|.*//.*"
    ),
    _fits(
        f"{_any_of(KEY_PREFIXES)}.{{12,}}",
        no=f"(?i)[<${{%].*|[x*]+|{_any_of(PLACEHOLDERS)}.*",
    ),
    _make_context_labeler(
        "password passwd pwd passphrase passwort contraseña secret token key apikey bearer",
        no="commit sha md checksum hash digest uuid version",
    ),
)
_NAME_LABELERS = (
    _make_gazetteer_labeler(GIVEN_NAMES + FAMILY_NAMES, no=NOT_NAMES),
    _make_context_labeler(NAME_CUES),
)
_GIVEN_NAME = _any_of(GIVEN_NAMES.title())
_KINDS = (
    _EntityKind(
        "secret",
        re.compile(r"""[=:] ?["']?([^\s"',;]{6,}+)"""),
        *_SECRET_LABELERS,
        may_occur=lambda text: "=" in text or ":" in text,
    ),
    _EntityKind(
        "secret",
        re.compile(rf"{_any_of(KEY_PREFIXES)}[A-Za-z0-9_.-]{{11,}}[A-Za-z0-9]"),
        *_SECRET_LABELERS,
        may_occur=bool,
    ),
    _EntityKind(
        "card_number",
        re.compile(
            r"[0-9](?<![\w.-].)[0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4,6}){2,3})(?![\w-])"
        ),
        _fits(r"\d{4}([ -]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})"),
        # Issuer prefixes for Visa, Mastercard, American Express and Discover.
        _fits(r"(?:4|5[1-5]|2[2-7]|3[47]|6011|65).*", no="[0189].*"),
        _make_context_labeler(
            "card visa mastercard amex credit debit karte carte tarjeta",
            no=_NON_PII_NUMBER_CUES,
        ),
        is_possible=lambda number: passes_luhn(extract_digits(number)),
    ),
    _EntityKind(
        "iban",
        re.compile(
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
        ),
        _fits(r"\w+|(?:\w{4} )+\w{1,4}"),
        _fits(f"{_any_of(IBAN_COUNTRIES)}.*"),
        _make_context_labeler(
            "iban account bank konto compte cuenta", no=_NON_PII_NUMBER_CUES
        ),
        is_possible=_passes_mod_97,
    ),
    _EntityKind(
        "ipv6",
        re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}(?![\w:])"),
        _fits(r"\w+(?:::?\w+){2,}"),
        # Prefixes of global, private and link-local addresses.
        _fits(r"(?i)(?:[23]...|f[cd]..|fe80):.*"),
        _make_context_labeler("ip address host client server", no=_NON_PII_NUMBER_CUES),
        may_occur=lambda text: "::" in text or text.count(":") >= 7,
        is_possible=_is_ipv6,
    ),
    _EntityKind(
        "national_id",
        re.compile(r"[0-9](?<![\w.-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"),
        _fits(r"...-..-...."),
        # Social security numbers are never issued with these areas, groups and serials.
        _fits(r"...\D..\D....", no=r"(?:000|666|9..).*|...\D?00.*|.*0000"),
        _make_context_labeler(
            "ssn social security taxpayer passport", no=_NON_PII_NUMBER_CUES
        ),
    ),
    _EntityKind(
        "local_phone",
        re.compile(
            r"[(0-9](?<![\w.-].)[0-9]{2,4}\)?[ ./-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![\w-])"
        ),
        _fits(r"\(\d{3}\) ?\d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}"),
        # A North American area code, or the trunk prefix 0 of most other countries.
        _fits(r"\(?(?:[2-9][0-8]\d|0[1-9]\d{1,3})\D.*"),
        _make_context_labeler(
            "phone tel telephone mobile fax call telefon teléfono",
            no=_NON_PII_NUMBER_CUES,
        ),
    ),
    _EntityKind(
        "address",
        re.compile(rf"[0-9](?<![\w.-].)[0-9]{{0,4}}(?: {_CAPITALISED}){{2,4}}"),
        _fits(f"(?i).* {_any_of(STREET_SUFFIXES)}"),
        _make_gazetteer_labeler(STREET_SUFFIXES),
        _make_context_labeler(
            "address lives live living resides deliver ship",
            no="chapter section version",
        ),
    ),
    _EntityKind(
        "name",
        re.compile(
            rf"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]++(?:-{_CAPITALISED})?(?: [A-Z]\.)?"
            rf"(?: {_NAME_PART}){{1,3}}(?!\w)"
        ),
        _fits(r"\S+ (?:\w\. )?\S+", no=r".*\b(\w+) \1\b.*"),
        *_NAME_LABELERS,
        may_occur=bool,
        # Titles and sentence-initial words are also capitalised, so strip them from the name.
        opener=re.compile(
            rf"{_any_of(NAME_CUES.title())} |(?!{_GIVEN_NAME} )\w+ (?={_GIVEN_NAME}[ -])|"
        ),
    ),
    _EntityKind(
        "name",
        re.compile(
            rf"\b{_any_of(TITLES.title())}\.? ({_NAME_PART})(?![\w-]| [A-ZÀ-Þ])"
        ),
        _fits(r"\S{3,}"),
        *_NAME_LABELERS,
        may_occur=re.compile(rf"{_any_of(TITLES.title())}\.? ").search,
    ),
)
KINDS = tuple(dict.fromkeys(kind.name for kind in _KINDS))

#: Feature vector: an index into `KINDS`, the `LABELERS` votes, then the 0/1 `SHAPE_FEATURES`.
Evidence = tuple[int, ...]


def find_candidates(text: str) -> Iterator[tuple[Span, Evidence]]:
    """Yield each candidate PII span with its feature vector."""
    for kind in _KINDS:
        for match in kind.proposer.finditer(text) if kind.may_occur(text) else ():
            start, end = match.span(kind.proposer.groups)
            start = kind.opener.match(text, start, end).end()
            value = text[start:end]
            context = text[max(0, start - _CONTEXT_CHARS) : start]
            if not kind.is_possible(value):
                continue
            votes = kind.regex(value), kind.gazetteer(value), kind.context(context)
            previous_char = context.rstrip(" \"'")[-1:]
            shape_features = (
                len(value) >= 16,
                has_digit(value),
                value not in (value.lower(), value.upper()),
                previous_char in ("=", ":"),
                previous_char in ".!?\n",
            )
            yield Span(kind.name, start, end), (
                KINDS.index(kind.name),
                *votes,
                *map(int, shape_features),
            )

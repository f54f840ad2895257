"""PII candidate patterns and the noisy labeling functions that vote on matches: 1 (PII), -1 (not PII) or 0 (abstain)."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = """
    Alejandro Alice Ana Andrea Andreas Andrew Anna Antonio Barbara Camille Carlos Carmen Catherine Charles Christopher
    Claudia Daniel David Elizabeth Emily Emma Francisco Hans Isabel Isabelle James Jane Javier Jean Jennifer Jessica
    John Jose Joseph Juan Julia Karen Klaus Laura Linda Lisa Luis Manuel Maria Marie Mark Mary Matthew Michael Michel
    Monika Nathalie Nicolas Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas
    Ursula William Wolfgang
""".split()
SURNAMES = frozenset("""
    Anderson Becker Bernard Brown Davis Doe Dubois Durand Fernandez Fischer Garcia Gonzalez Hernandez Hoffmann Jackson
    Johnson Jones Lee Leroy Lopez Martin Martinez Meyer Miller Moore Moreau Müller Perez Petit Rodriguez Sanchez Schmidt
    Schneider Schulz Smith Taylor Thompson Wagner Weber White Williams Wilson
""".split())
# Words that mark a capitalised word pair as a place, organisation or other non-person entity.
NON_PERSON_WORDS = "Airport Avenue Bank College Company Foundation Hospital License Park Road Street University".split()

# Context keywords that indicate PII, by kind.
CUES = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo|kontakt",
    "ip": "ip|address|host|client|login|adresse",
    "card": "card|visa|mastercard|amex|credit|debit|payment|carte|karte|tarjeta",
    "phone": "phone|tel|telephone|mobile|cell|call|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social|security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "address": "address|lives?|living|resides?|ship|deliver",
    "name": "mr|mrs|ms|dr|prof|herr|frau|mme|sr|sra|dear|name|signed|regards",
}
# Context keywords that indicate a non-personal identifier.
NEGATIVE_CUES = "version|release|build|section|chapter|figure|isbn|issn|doi|order|invoice|sku|serial|tracking|timestamp"

# Standard formats, by kind.
STRICT_FORMS = {
    "email": r"[\w+-]+(\.[\w+-]+)*(@|\W*at\W*)[A-Za-z0-9].*\b[A-Za-z]{2,}",
    "ip": r"((0|[1-9]\d{0,2})\.){3}(0|[1-9]\d{0,2})",
    "card": r"\d{15,16}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}",
    "phone": r"\+\d{1,3}( ?\(\d{1,4}\))?([ .-]?\d{1,4}){2,5}|(\([2-9]\d\d\) ?|[2-9]\d\d[.-])[2-9]\d\d[.-]\d{4}",
}
# Gazetteer patterns by kind, such as top-level domains, card issuer prefixes, dialling codes and country codes.
KNOWN_PARTS = {
    "email": r"(?i)\b(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "card": r"^(4|5[1-5]|2[2-7]|3[457]|6011|62|65)",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "iban": r"^(AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "address": r" (Street|Avenue|Road|Boulevard|Lane|Drive)$",
    "name": rf"^({'|'.join(GIVEN_NAMES)})\b",
}
# Reserved or generic values that do not identify a person, by kind.
RESERVED = {
    "email": r"(?i)^(no-?reply|postmaster|webmaster|info|support)\b",
    "ip": r"^(0|127|255)\.",
    "national_id": r"^(000|666|9)|-00-|0000$",
    "phone": r"^(\+1\W*|\()?8(00|88|77|66)\b",
}

CONTEXT_CHARS = 32
MAX_VALUE_CHARS = 256


class Candidate(NamedTuple):
    """A candidate span's kind and text, with up to ``CONTEXT_CHARS`` characters of context on each side."""

    kind: str
    value: str
    before: str
    after: str


class CandidatePattern(NamedTuple):
    """A regex for candidate spans. ``hint`` is a cheaper RE2 prefilter that must match every text ``pattern`` matches.

    If ``certain`` is set, matches that pass ``checksum`` are treated as PII regardless of the model's score.
    """

    kind: str
    pattern: str
    hint: str
    certain: bool = False


_SURNAME = r"\p{Lu}\p{Ll}{1,24}\b"
_STREETS = "(Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive)"
_TITLES = r"(Mrs?|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? "

# The lookbehinds in the first two patterns keep the search linear on long character runs without changing the matches.
CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        True,
    ),
    CandidatePattern(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\d\.\d+\.\d+\.\d", True
    ),
    CandidatePattern("card", r"[0-9](?:[ -]?[0-9]){11,}+", r"\d([ -]?\d){11}", True),
    CandidatePattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+\d", True),
    CandidatePattern(
        "email",
        r"(?<![\w.+-])[\w.+-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63}+){1,5}",
        r"[\[(]at[\])]",
    ),
    CandidatePattern(
        "phone",
        r"(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
        r"\d{3}[.-]\d{4}",
    ),
    CandidatePattern(
        "national_id", r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}", r"\d-\d\d-\d{4}"
    ),
    CandidatePattern(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        r"[A-Z]{2}\d\d",
    ),
    CandidatePattern(
        "address",
        rf"\b[0-9]{{1,5}}(?: {_SURNAME}){{1,3}} {_STREETS}\b",
        rf" {_STREETS}\b",
    ),
    CandidatePattern(
        "name",
        rf"\b(?:{'|'.join(GIVEN_NAMES)}) {_SURNAME}|\b{_TITLES}\K{_SURNAME}(?: {_SURNAME})?",
        rf"(({'|'.join(GIVEN_NAMES)}) |{_TITLES})[^a-z]",
    ),
)
KINDS = tuple(dict.fromkeys(rule.kind for rule in CANDIDATE_PATTERNS))


def checksum(candidate: Candidate) -> int:
    """Vote on whether the value passes its kind's checksum, range or length check. Any email containing "@" passes."""
    kind, value = candidate.kind, candidate.value
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return _vote(
            all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
        )
    if kind == "card":
        return _vote(13 <= len(digits) <= 19 and _passes_luhn(digits))
    if kind == "phone":
        return _vote(9 <= len(digits) <= 15)
    if kind == "iban":
        return _vote(
            int(
                "".join(
                    str(int(char, 36)) for char in value[4:] + value[:4] if char != " "
                )
            )
            % 97
            == 1
        )
    return int(kind == "email" and "@" in value)


def strict_form(candidate: Candidate) -> int:
    """Vote on whether the value matches the standard format for its kind."""
    pattern = STRICT_FORMS.get(candidate.kind)
    return (
        _vote(
            len(candidate.value) <= MAX_VALUE_CHARS
            and re.fullmatch(pattern, candidate.value)
        )
        if pattern
        else 0
    )


def stands_alone(candidate: Candidate) -> int:
    """Vote on whether the value is a standalone token rather than part of a longer identifier. Abstain on names."""
    if candidate.kind == "name":
        return 0
    return _vote(
        not (
            re.search(r"(\w|\d[.,/-])\Z", candidate.before)
            or re.match(r"\w|[.,/-]\d", candidate.after)
        )
    )


def filler_digits(candidate: Candidate) -> int:
    """Vote against long placeholder numbers with at most two distinct digits or an ascending digit sequence."""
    digits = re.sub("[^0-9]", "", candidate.value)
    return -(len(digits) >= 9 and (len(set(digits)) <= 2 or "123456789" in digits))


def known_part(candidate: Candidate) -> int:
    """Vote for values that match a gazetteer pattern."""
    return int(
        candidate.kind in KNOWN_PARTS
        and bool(re.search(KNOWN_PARTS[candidate.kind], candidate.value))
    )


def reserved_value(candidate: Candidate) -> int:
    """Vote against reserved or generic values that do not identify a person."""
    return -(
        candidate.kind in RESERVED
        and bool(re.search(RESERVED[candidate.kind], candidate.value))
    )


def last_name(candidate: Candidate) -> int:
    """Vote for names ending in a known surname, and against those ending in a non-person or repeated word."""
    if candidate.kind != "name":
        return 0
    *leading_words, last_word = candidate.value.split()
    return (last_word in SURNAMES) - (
        last_word in NON_PERSON_WORDS or last_word in leading_words
    )


def cue_before(candidate: Candidate) -> int:
    """Vote for values preceded by a context keyword for their kind."""
    return int(
        bool(re.search(rf"\b({CUES[candidate.kind]})\b", candidate.before.lower()))
    )


def counter_cue_before(candidate: Candidate) -> int:
    """Vote against values immediately preceded by a negative cue, such as "order" or "version"."""
    return -bool(
        re.search(
            rf"\b({NEGATIVE_CUES})( (no\.?|number|id))?[ :#]*\Z",
            candidate.before.lower(),
        )
    )


# Labeling functions and their prior accuracies.
LABELERS: dict[Callable[[Candidate], int], float] = {
    checksum: 0.80,
    strict_form: 0.80,
    stands_alone: 0.70,
    filler_digits: 0.95,
    known_part: 0.70,
    reserved_value: 0.95,
    last_name: 0.90,
    cue_before: 0.90,
    counter_cue_before: 0.97,
}


def apply_labelers(candidate: Candidate) -> list[int]:
    """Return one vote per labeling function, in ``LABELERS`` order.

    Format-based labelers abstain after a negative cue, since an order or version number can have the same format as PII.
    """
    suppressed = (
        (checksum, strict_form, stands_alone, known_part)
        if counter_cue_before(candidate)
        else ()
    )
    return [0 if labeler in suppressed else labeler(candidate) for labeler in LABELERS]


def _vote(condition: object) -> int:
    return 1 if condition else -1


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0

"""Definitions of each kind of personal data: its pattern, validator, and positive and negative keywords.

Patterns are Java regular expressions. Possessive quantifiers and lookbehinds keep matching linear in time and avoid
stack overflows, even on a megabyte of digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers, stored as space-separated alternatives: common given names and surnames in the languages of western
# Europe and North America, capitalised words that are not personal names, street types, and top-level domains.
GIVEN_NAMES = (
    "Ahmed Alice Amanda Andrew Anna Anthony Antonio Barbara Bob Brian Carlos Carmen Catherine Charles Christopher "
    "Claire Daniel David Elena Elizabeth Emily Emma Fatima Francisco François George Hans Helen Isabel Jacques James "
    "Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Kevin Klaus Laura Linda Lisa Lucía "
    "Luis Manuel Margaret Maria María Marie Mary Matthew Michael Michelle Miguel Mohammed Monika Nancy Nicolas Olivia "
    "Patricia Paul Peter Philippe Pierre Priya Richard Robert Sabine Sandra Sarah Sophie Stefan Steven Susan Thomas "
    "Ursula Wei William Wolfgang"
)
SURNAMES = (
    "Anderson Becker Bernard Brown Chen Clark Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González "
    "Harris Hernandez Hoffmann Jackson Johnson Jones Khan Kim Kumar Lee Lefebvre Lewis Lopez López Martin Martinez "
    "Martínez Meyer Miller Moore Moreau Müller Nguyen Patel Pérez Robinson Rodriguez Rodríguez Rossi Sánchez Schmidt "
    "Schneider Silva Singh Smith Taylor Thompson Wagner Walker Wang Weber Williams Wilson Zhang"
)
NON_NAME_WORDS = (
    "Airport Avenue Bank Church City College Commons Company County General Hospital Hotel Inc Island Lake License "
    "Ltd Museum New North Public Reserved River Road Saint San Santa School South States Street The United University"
)
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
TOP_LEVEL_DOMAINS = "at au be br ca ch cn co com de edu es eu fr gov in info io it jp me mx net nl org ru uk us"

# Context words indicating that the following span is technical or commercial rather than personal.
COUNTER_CUES = "build checksum commit digest hash invoice isbn md5 order part ref section serial sha sha1 sku version"


@dataclass(frozen=True)
class SpanKind:
    """Detection rules for one kind of span. Word lists are space-separated regular expressions.

    ``marker`` is a character that every match contains, where ``0`` stands for any digit. ``is_valid`` is the
    kind's checksum or range check. If ``needs_cue`` is set, a match is usually not personal data unless a cue word
    precedes it.
    """

    name: str
    pattern: str
    marker: str
    cues: str
    is_valid: Callable[[Column], Column] | None = None
    known_starts: str = ""
    known_ends: str = ""
    unlikely_words: str = ""
    needs_cue: bool = False


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _has_valid_octets(span: Column) -> Column:
    return F.forall(F.split(span, r"\."), lambda octet: octet.cast("double") <= 255)


def _passes_luhn(span: Column) -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(span)), ""), compute_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, value: total + value)
    return F.length(_extract_digits(span)).between(14, 19) & (checksum % 10 == 0)


def _passes_mod_97(span: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            remainder * F.when(character <= "9", 10).otherwise(100)
            + F.conv(character, 36, 10).cast("int")
        ) % 97

    rotated = F.regexp_replace(F.replace(span, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


# Valid matches of these kinds are always treated as personal data, regardless of the classifier's prediction.
BASE_KINDS = (
    SpanKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
        cues="contact e-?mail mailto reach write",
        is_valid=lambda span: F.lit(True),
        known_ends=TOP_LEVEL_DOMAINS,
    ),
    SpanKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        marker="0",
        cues="address client host ip login server",
        is_valid=_has_valid_octets,
    ),
    SpanKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        marker="0",
        cues="amex card carte karte mastercard tarjeta visa",
        is_valid=_passes_luhn,
        known_starts="(?:3[47]|4.|5[1-5]|6[05]).{12}",
    ),
    SpanKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        marker="+",
        cues="call cell fax mobile phone tel telefon teléfono téléphone",
        is_valid=lambda span: F.length(_extract_digits(span)).between(10, 15),
        known_starts=r"\+1 \+3[1349] \+4[1349] \+5[25] \+61 \+8[16] \+91",
    ),
)

# Matches of these kinds are treated as personal data only if the classifier accepts them.
LEARNED_KINDS = (
    SpanKind(
        "name",
        r"\p{Lu}\p{Ll}++ (?:\p{Lu}\. )?\p{Lu}(?:'\p{Lu})?\p{Ll}[\p{L}-]*+(?! \p{Lu}\p{Ll})",
        marker=" ",
        cues="dear dr frau herr madame mme monsieur mr mrs ms name patient prof señora? signed sincerely sra?",
        known_starts=" ".join(rf"{name}\s" for name in GIVEN_NAMES.split()),
        known_ends=SURNAMES,
        unlikely_words=NON_NAME_WORDS,
        needs_cue=True,
    ),
    SpanKind(
        "address",
        rf"[0-9]{{1,5}}+(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{'|'.join(STREET_TYPES.split())})\b",
        marker="0",
        cues="address deliver lives? resides? ship",
        known_ends=STREET_TYPES,
    ),
    SpanKind(
        "birth_date",
        r"[0-9](?:[0-9]{3}-[01][0-9]-[0-3][0-9]|[0-9]?[./][0-3]?[0-9][./][12][0-9]{3})",
        marker="0",
        cues="birth birthday born dob geboren naci[dm]\\w+ naissance",
        needs_cue=True,
    ),
    SpanKind(
        "local_phone",
        r"[(0-9](?<![0-9+][ .-]?.)(?:[0-9]{3}\) ?|[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}",
        marker="0",
        cues="call cell fax mobile phone tel",
        is_valid=lambda span: _extract_digits(span).rlike("^[2-9]..[2-9].{6}$"),
    ),
    SpanKind(
        "social_security",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        marker="0",
        cues="security ssn taxpayer",
        is_valid=lambda span: ~span.rlike("^000|^666|^9|-00-|-0000"),
    ),
    SpanKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3}\b)?",
        marker="0",
        cues="account compte cuenta iban konto",
        is_valid=_passes_mod_97,
        known_starts="AT BE CH DE ES FR GB IE IT NL PL PT",
    ),
    SpanKind(
        "secret",
        r"[\w-](?<![\w-]{2})(?=[\w-]{19})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        marker="0",
        cues="apikey bearer key passwd password secret token",
        known_starts="AIza AKIA gh[opsu]_ glpat- [ps]k[_-] xox[abp]-",
    ),
)

KINDS = BASE_KINDS + LEARNED_KINDS

"""PII types, their candidate extraction patterns, and the weak supervision labeling functions that vote on candidates.

A labeling function returns 1 (PII), -1 (not PII) or 0 (abstain). Individual labeling functions may be noisy.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given and family names, public email providers, street suffixes, and organisation name keywords.
GIVEN_NAMES = """
    Ahmed Alice Ana Andrew Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma
    Fatima François Hans Isabel James Jane Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus Laura Linda
    Lucas Luis Maria María Marie Mark Mary Michael Mohammed Olivia Patricia Paul Peter Pierre Priya Richard Robert
    Sarah Sophie Stefan Susan Thomas Wei William
"""
FAMILY_NAMES = """
    Anderson Bernard Brown Chen Davis Doe Dubois Dupont Fernández Fischer Garcia García González Johnson Jones Khan Kim
    Lee López Martin Martínez Meyer Miller Moore Müller Nguyen Patel Rodríguez Rossi Schmidt Schneider Silva Singh
    Smith Taylor Wang Weber Williams Wilson Zhang
"""
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton yahoo yandex"
STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
NON_PERSON_WORDS = "Act Bank College Company Foundation Hospital Institute License School Street University"
NEVER_MATCH_PATTERN = "(?!)"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(16, 19) & F.call_function(
        "luhn_check", _extract_digits(value)
    )


def _is_account(value: Column) -> Column:
    """Validate an account number with the Luhn checksum, or an IBAN with the mod-97 checksum."""

    def mod97_step(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    rotated = F.regexp_replace(F.translate(value, " -", ""), "^(.{4})(.*)", "$2$1")
    is_valid_iban = F.aggregate(F.split(rotated, ""), F.lit(0), mod97_step) == 1
    return F.when(value.rlike("^[A-Z]"), is_valid_iban).otherwise(
        F.call_function("luhn_check", _extract_digits(value))
    )


def _regex_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


class PiiKind(NamedTuple):
    """Detection rules for one PII type.

    ``pattern`` extracts candidates. ``valid`` strictly validates a candidate and returns null if inconclusive. Valid
    candidates of a ``certain`` type are always reported. ``known`` and ``harmless`` are the positive and negative
    gazetteer patterns, and ``cues`` are context keywords that precede this type. ``needs`` is a prefilter: texts
    without that character are skipped, with ``0`` meaning any digit.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    cues: str
    known: str = NEVER_MATCH_PATTERN
    harmless: str = NEVER_MATCH_PATTERN
    needs: str = "0"
    certain: bool = False


_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
_MAIL_CUES = "contact correo courriel e-?mail mail reach write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone telephone"
_CARD_CUES = "account amex card carte credit iban karte konto mastercard tarjeta visa"
_CARD_ISSUERS = "^(?:3[47]|4|5[1-5]|6011)"
_NAME = r"\p{Lu}\p{Ll}{1,20}+"

# Use possessive quantifiers and anchor matches to the start of a character run to avoid catastrophic backtracking.
PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: value.isNotNull(),
        _MAIL_CUES,
        known=f"(?i)@{_regex_alternation(MAIL_PROVIDERS)}",
        harmless="(?i)^no-?reply@",
        needs="@",
        certain=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _regex_matcher(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        "address client host ip server",
        harmless=r"^(?:0|127|255)\.",
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        _is_card,
        _CARD_CUES,
        known=_CARD_ISSUERS,
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
        _PHONE_CUES,
        known=r"^\+(?:1|3[0-49]|4[3-9]|5[25]|61|8[126]|91)",
        certain=True,
    ),
    PiiKind(
        "account",
        r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4,6}){2,3}|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        _is_account,
        _CARD_CUES,
        known=f"{_CARD_ISSUERS}|^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL)",
    ),
    PiiKind(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b|\b0[0-9]{1,4}(?:[ .-]?[0-9]{2,4}){2,4}\b",
        lambda value: F.when(
            value.rlike(r"^(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-]"), True
        ),
        _PHONE_CUES,
        harmless=r"^\(?0?8(?:00|88|77)",
    ),
    PiiKind(
        "national_id",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _regex_matcher("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        "id security ssn taxpayer",
    ),
    PiiKind(
        "secret",
        r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])(?=[0-9_+-]*+[A-Za-z])[\w+-]{20,}+={0,2}",
        lambda value: F.when(
            value.rlike(r"^(?:[A-Za-z]{3,}+[_-]){2}[A-Za-z]{3,}+(?:[_-]|$)"), False
        ),
        "api_?key auth bearer credential key passwd password secret token",
        known="^(?:AKIA|AIza|gh[pousr]_|glpat-|sk[_-]|xox[abp]-)",
    ),
    PiiKind(
        "birth_date",
        r"\b(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./](?:19|20)[0-9]{2})\b",
        lambda value: F.when(value.rlike(r"\b(?:00|3[2-9]|[4-9][0-9])\b"), False),
        "birth birthday born dob geboren nacimiento naissance",
    ),
    PiiKind(
        "address",
        rf"\b[0-9]{{1,5}}(?: {_NAME}){{2,4}}",
        lambda value: F.when(value.startswith("0"), False),
        "address live lives living resides ship",
        known=rf" {_regex_alternation(STREET_WORDS)}\b",
    ),
    PiiKind(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?\[at\] ?[\w-]++(?:(?: ?\[dot\] ?|\.)[\w-]++)++",
        _regex_matcher(r"(?i)\b[a-z]{2,6}$"),
        _MAIL_CUES,
        known=rf"(?i)\] ?{_regex_alternation(MAIL_PROVIDERS)}",
        needs="[",
    ),
    PiiKind(
        "person",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}{{1,20}}+ {_NAME}(?!\p{{L}}| \p{{Lu}}\p{{Ll}})",
        lambda value: F.when(
            value.rlike(f" {_regex_alternation(FAMILY_NAMES)}$"), True
        ),
        "dear dr frau madame monsieur mr mrs ms name patient prof regards señor señora signed",
        known=f"^{_regex_alternation(GIVEN_NAMES)} ",
        harmless=rf"\b{_regex_alternation(NON_PERSON_WORDS)}\b",
        needs="",
    ),
)
NEGATIVE_CUES = "build checksum commit doi hash invoice isbn md5 order release sha[0-9]* sku tracking version"


def _dispatch_by_kind(span: Column, rule: Callable[[PiiKind], Column]) -> Column:
    case_expr = F
    for kind_index, kind in enumerate(PII_KINDS):
        case_expr = case_expr.when(span["kind"] == kind_index, rule(kind))
    return case_expr


def _has_preceding_cue(span: Column, cues: str) -> Column:
    """Check whether a cue precedes the span, with at most two short words in between."""
    return span["before"].rlike(
        rf"(?iu)(?<!\p{{L}}){_regex_alternation(cues)}(?:\P{{L}}++\p{{L}}{{1,6}}+){{0,2}}\P{{L}}*+\z"
    )


def labeler_votes(span: Column) -> Column:
    """Return the labeling function votes for a candidate span, in ``LABELERS`` order."""
    value = span["value"]
    before = span["before"]
    after = span["after"]
    return F.array(
        F.coalesce(
            2 * _dispatch_by_kind(span, lambda kind: kind.valid(value)).cast("int") - 1,
            F.lit(0),
        ),
        -value.rlike(r"^(\S{1,24}) \1$|(\w)\2{7}").cast("int"),
        _dispatch_by_kind(span, lambda kind: value.rlike(kind.known)).cast("int"),
        -_dispatch_by_kind(span, lambda kind: value.rlike(kind.harmless)).cast("int"),
        _dispatch_by_kind(span, lambda kind: _has_preceding_cue(span, kind.cues)).cast(
            "int"
        ),
        -_has_preceding_cue(span, NEGATIVE_CUES).cast("int"),
        -(
            before.rlike(r"(?:[\p{L}/]|[0-9][.,-])\z")
            | after.rlike(r"^(?:\p{L}|[.,-][0-9])")
        ).cast("int"),
    )


# Possible non-abstain votes per labeling function. Two use regexes, two use gazetteers and three use context.
LABELERS = {
    "valid_format": (-1, 1),
    "repetitive": (-1,),
    "known_value": (1,),
    "harmless_value": (-1,),
    "cue_before": (1,),
    "counter_cue_before": (-1,),
    "inside_longer_token": (-1,),
}

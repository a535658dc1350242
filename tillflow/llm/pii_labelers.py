"""PII kinds and the labelers that vote on candidate spans of each kind.

A vote is 1 (PII), -1 (not PII) or 0 (abstain). All patterns run in linear time and constant stack
space: their quantifiers are possessive, and a look-behind stops them from restarting inside a run.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    conv,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

# Gazetteers: common top-level domains, card issuer prefixes, calling codes, IBAN countries, key
# prefixes, given names and street types.
DOMAINS = "com|org|net|edu|gov|io|info|eu|uk|de|fr|es|it|nl|ca|au|jp|cn|in|br|ru"
CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[04-8]|6[025]"
CALLING_CODES = (
    "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-6][0-9]|35[0-9]"
)
IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|[sr]k_live_"
GIVEN_NAMES = (
    "Alice|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emma|Hans|"
    "Jacques|James|Jane|Javier|Jean|Jennifer|John|José|Joseph|Juan|Julia|Jürgen|Karl|Klaus|Laura|"
    "Linda|Lucía|Maria|Marie|Mary|Michael|Miguel|Mohammed|Patricia|Paul|Peter|Pierre|Richard|"
    "Robert|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Court|Square|Way"

# Values that do not identify a person: role mailboxes, local addresses and dummy values.
PLACEHOLDER = (
    r"(?i)^(no-?reply@|postmaster@|127\.|0\.0\.0\.0|255\.255\.|[0 -]++$)|x{6}|changeme"
)

# Context keywords indicating that the following number or name is not personal.
NEGATIVE_CUES = (
    "version|release|build|commit|checksum|sha[0-9]*|isbn|order|invoice|serial|section"
)

# Number of characters that the context labelers read on each side of a span.
CONTEXT_CHARS = 40


def extract_digits(value: Column) -> Column:
    """Return only the ASCII digits of a string."""
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = extract_digits(value)
    terms = transform(regexp_extract_all(reverse(digits), lit("."), 0), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    return when(length(digits).between(12, 19), passes_luhn).otherwise(False)


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return (
        aggregate(regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_mod97)
        == 1
    )


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


class PiiKind(NamedTuple):
    """The candidate pattern and labeler rules for one kind of PII.

    ``hint`` is a cheap prefilter that must match any text that ``pattern`` matches. A match of a
    ``base`` kind that passes its ``check`` is PII regardless of the votes. ``shape`` is a value's
    typical format, ``listed`` its gazetteer pattern and ``cues`` the keywords that precede it.
    """

    name: str
    pattern: str
    hint: str
    cues: str
    shape: str | None = None
    listed: str | None = None
    check: Callable[[Column], Column] | None = None
    base: bool = False


_MAIL_CUES = "e-?mail|mailto|contact|write|courriel|correo"
_PHONE_CUES = "phone|tel|telefon|teléfono|téléphone|call|mobile|fax"

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues=_MAIL_CUES,
        shape=r"^[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,}$",
        listed=rf"(?i)\.({DOMAINS})$",
        base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint="[0-9]",
        cues="ip|host|client|address|login",
        shape=r"^[1-9][0-9]{1,2}(\.(0|[1-9][0-9]{0,2})){3}$",
        check=_is_ip,
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint="[0-9]",
        cues="card|visa|mastercard|amex|karte|carte|tarjeta",
        shape=r"^([0-9]{4}[ -]?){3}[0-9]{4}$|^[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{5}$",
        listed=f"^({CARD_ISSUERS}).{{11}}",
        check=_is_card,
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="[0-9]",
        cues=_PHONE_CUES,
        shape=r"^\+[1-9][0-9]{0,2}[ .-]?(\([0-9]{1,4}\))?([ .-]?[0-9]){6,12}$",
        listed=rf"^\+({CALLING_CODES})",
        check=_is_phone,
        base=True,
    ),
    PiiKind(
        "telephone",
        r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
        hint="[0-9]",
        cues=_PHONE_CUES,
        shape=r"^(\(|0|[2-9][0-9]{2}[.-][2-9][0-9]{2}[.-][0-9]{4}$)",
    ),
    PiiKind(
        "mailbox",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        hint=r"[\[(]at",
        cues=_MAIL_CUES,
        shape="[A-Za-z]{2}$",
        listed=rf"(?i)\b({DOMAINS})$",
    ),
    PiiKind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint="[0-9]",
        cues="ssn|social security|taxpayer",
        check=_is_ssn,
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        hint="[0-9]",
        cues="iban|account|konto|compte|cuenta",
        listed=f"^({IBAN_COUNTRIES})",
        check=_is_iban,
    ),
    PiiKind(
        "secret",
        rf"(?<!\w)(?:(?={KEY_PREFIXES})|(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z]))\w{{12,}}+",
        hint="[0-9_]|A[KSI][Iz]",
        cues="password|passwd|passwort|secret|token|key|bearer",
        shape=r"^([0-9a-f]{16,}+|[A-Z0-9]{20}|\w{32,}+)$",
        listed=f"^({KEY_PREFIXES})",
    ),
    PiiKind(
        "address",
        r"(?<![0-9])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}+",
        hint="[0-9]",
        cues="address|lives|living|resides|deliver|ship",
        listed=f" ({STREET_TYPES})$",
    ),
    PiiKind(
        "name",
        r"\p{Lu}\p{Ll}++(?<!Dear|Mr|Mrs|Ms|Dr|Herr|Frau) \p{Lu}\p{Ll}++",
        hint=" ",
        cues="name|dear|signed|mr|mrs|ms|dr|herr|frau|madame|monsieur|señora?",
        listed=f"^({GIVEN_NAMES}) ",
    ),
)


def by_kind(rule: Callable[[PiiKind], Column | None]) -> Column:
    """Evaluate the rule's expression for each candidate's ``kind``, or null if it has none."""
    cases = ((kind.name, rule(kind)) for kind in KINDS)
    return coalesce(
        *(when(col("kind") == name, expr) for name, expr in cases if expr is not None)
    )


def _vote(condition: Column, if_true: int, if_false: int) -> Column:
    return coalesce(condition.cast("int") * (if_true - if_false) + if_false, lit(0))


def _preceded_by_cue(cues: str, max_words_between: int) -> Column:
    gap = rf"(\W++\w++){{0,{max_words_between}}}"
    return col("before").rlike(rf"(?iU)(?<!\p{{L}})({cues}){gap}\W*+\z")


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote expression over ``kind``, ``value``, ``before`` and ``after``."""
    value = col("value")
    is_partial_token = col("before").rlike(r"[\p{L}\p{N}]\z") | col("after").rlike(
        r"^(\p{L}|\.?\p{N})"
    )
    return {
        "regex_shape": _vote(
            by_kind(lambda kind: kind.shape and value.rlike(kind.shape)), 1, -1
        ),
        "regex_check": _vote(
            by_kind(lambda kind: kind.check and kind.check(value)), 1, -1
        ),
        "gazetteer": _vote(
            by_kind(lambda kind: kind.listed and value.rlike(kind.listed)), 1, 0
        ),
        "gazetteer_placeholder": _vote(value.rlike(PLACEHOLDER), -1, 0),
        "context_cue": _vote(
            by_kind(lambda kind: _preceded_by_cue(kind.cues, 2)), 1, 0
        ),
        "context_counter_cue": _vote(_preceded_by_cue(NEGATIVE_CUES, 1), -1, 0),
        "context_boundary": _vote(is_partial_token, -1, 0),
    }

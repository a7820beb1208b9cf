"""The kinds of personal data, and the regex, gazetteer and context labelers that vote on candidates.

Patterns use possessive repeats and start only where a run of their characters starts. A long run of
digits or letters then neither overflows the matcher's stack nor takes quadratic time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    substr,
    transform,
    when,
)

from brokerlake.llm.expressions import regex_find_all, total

# Gazetteers: common top-level domains, card issuer prefixes, country calling codes, IBAN country
# codes, well-known access token prefixes, and common given names.
_TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|io|au|br|ca|ch|cn|de|es|eu|fr|in|it|jp|mx|nl|ru|sg|uk|us"
)
_CARD_ISSUER_PREFIXES = "2[2-7]|34|35|37|4|5[1-5]|6011|62|65"
_CALLING_CODES = "1|7|20|27|3[0-49]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-2]"
_IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
_TOKEN_PREFIXES = "AIza|AKIA|gh[pousr]_|glpat-|sk[-_]|xox[abp]-"
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Anna|Carlos|Daniel|David|Elena|Elizabeth|Emma|Fatima|Hans|James|Jane|Jean|Jennifer|"
    "John|José|Juan|Laura|Linda|Maria|Marie|Mary|Michael|Mohammed|Paul|Peter|Pierre|Priya|Robert|Sarah|"
    "Sophie|Susan|Thomas|Wei|William"
)

# Context words that indicate a technical identifier or place name rather than PII.
_NEGATIVE_CUES = "build|checksum|commit|digest|hash|invoice|isbn|md5|order|release|saint|serial|sha[0-9]*|sku|version"

# Prior accuracy of each labeling function, in the same order as :func:`votes`.
EXPECTED_ACCURACY = {
    "regex: well formed": 0.9,
    "regex: placeholder": 0.95,
    "gazetteer": 0.7,
    "context: cue": 0.9,
    "context: counter-cue": 0.95,
    "context: inside a word": 0.9,
}
SPAN_FEATURES = ("quoted", "assigned", "grouped", "ends a clause")


@dataclass(frozen=True)
class PiiType:
    """How one kind of personal data is found and judged.

    ``pattern`` proposes candidates, in texts that hold its ``trigger``. ``well_formed`` checks one and may
    give null to abstain. A well-formed candidate of a ``base`` kind is reported whatever the votes say.
    """

    name: str
    trigger: str
    pattern: str
    well_formed: Callable[[Column], Column]
    gazetteer: str
    cues: str
    base: bool = False


def _digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _is_ipv4_address(span: Column) -> Column:
    return forall(
        split(span, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(span: Column) -> Column:
    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (position % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    luhn_sum = total(
        transform(reverse(regex_find_all(span, "[0-9]")), apply_luhn_weight)
    )
    return when(length(_digits(span)).between(16, 19), luhn_sum % 10 == 0).otherwise(
        False
    )


def _is_iban(span: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = concat(substr(span, lit(5)), left(span, lit(4)))
    return aggregate(regex_find_all(rotated, "[A-Z0-9]"), lit(0), update_mod97) == 1


PII_TYPES = (
    PiiType(
        name="email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        well_formed=lambda span: lit(True),
        gazetteer=rf"(?i)\.(?:{_TOP_LEVEL_DOMAINS})$",
        cues="contact|e-?mail|mailto|write",
        base=True,
    ),
    PiiType(
        name="ip",
        trigger="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        well_formed=_is_ipv4_address,
        gazetteer=r"^(?:10|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168)\.",
        cues="address|client|host|ip|server",
        base=True,
    ),
    PiiType(
        name="card",
        trigger="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9]){12,}+",
        well_formed=_is_card_number,
        gazetteer=f"^(?:{_CARD_ISSUER_PREFIXES})",
        cues="amex|card|credit|debit|mastercard|visa",
        base=True,
    ),
    PiiType(
        name="phone",
        trigger="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        well_formed=lambda span: length(_digits(span)).between(8, 15),
        gazetteer=rf"^\+(?:{_CALLING_CODES})",
        cues="call|fax|mobile|phone|tel",
        base=True,
    ),
    PiiType(
        name="local_phone",
        trigger="[0-9]",
        pattern=r"(?=[(0-9])(?<![0-9][ .-]?|\+)(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![.-]?[0-9])",
        well_formed=lambda span: _digits(span).rlike("^[2-9]..[2-9]"),
        gazetteer=r"^\(?(?:202|206|212|213|305|312|415|416|617|713)",
        cues="call|fax|mobile|phone|tel",
    ),
    PiiType(
        name="ssn",
        trigger="[0-9]",
        pattern=r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        well_formed=lambda span: ~span.rlike("^(?:000|666|9)|-00-|0000$"),
        gazetteer="^(?:00[1-9]|0[1-9]|[1-5])",
        cues="social security|ssn|taxpayer",
    ),
    PiiType(
        name="iban",
        trigger="[0-9]",
        pattern=r"[A-Z]{2}(?<![A-Za-z0-9]{3})[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,2})?(?![A-Za-z0-9])",
        well_formed=_is_iban,
        gazetteer=f"^(?:{_IBAN_COUNTRIES})",
        cues="account|bank|iban|transfer",
    ),
    PiiType(
        name="secret",
        trigger="[0-9]",
        pattern=r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+",
        well_formed=lambda span: regexp_count(span, lit("[0-9][A-Za-z]")) >= 3,
        gazetteer=f"^(?:{_TOKEN_PREFIXES})",
        cues="apikey|auth|bearer|key|passwd|password|secret|token",
    ),
    PiiType(
        name="name",
        trigger=r"\p{Lu}",
        pattern=(
            rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{_GIVEN_NAMES}) \p{{Lu}}\p{{Ll}}++"
            r"|(?<=(?:Dr|Mr|Mrs|Ms|Prof)\. |name is )\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?)"
        ),
        well_formed=lambda span: when(span.contains(" "), True),
        gazetteer=f"^(?:{_GIVEN_NAMES})(?: |$)",
        cues="author|dear|dr|mr|mrs|ms|name|prof|signed",
    ),
)


def votes(
    pii_type: PiiType, span: Column, left_context: Column, right_context: Column
) -> Column:
    """Return each labeling function's vote on a candidate span: 1 (PII), -1 (not PII) or 0 (abstain)."""

    def vote(condition: Column, label: int) -> Column:
        return when(condition, label).otherwise(0)

    def is_preceded_by(cues: str) -> Column:
        return left_context.rlike(
            rf"(?i)(?<!\p{{L}})(?:{cues})(?!\p{{L}})[^\n]{{0,16}}\z"
        )

    return array(
        coalesce(pii_type.well_formed(span).cast("int") * 2 - 1, lit(0)),
        vote(span.rlike(r"(?i)([0-9x])(?:[ .-]?\1){7}|^(\p{L}++) \2$"), -1),
        vote(span.rlike(pii_type.gazetteer), 1),
        vote(is_preceded_by(pii_type.cues), 1),
        vote(is_preceded_by(_NEGATIVE_CUES), -1),
        vote(
            left_context.rlike(r"[\p{L}\p{N}]\z")
            | right_context.rlike(r"^[\p{L}\p{N}]"),
            -1,
        ),
    )


def traits(span: Column, left_context: Column, right_context: Column) -> Column:
    """Return a span's binary ``SPAN_FEATURES``. No labeling function uses them; the classifier learns their weights."""
    features = (
        left_context.rlike(r"[\"'<(]\z"),
        left_context.rlike(r"[:=] ?[\"']?\z"),
        span.rlike("[ -]"),
        right_context.rlike(r"^(?:[.,;\n]|\z)"),
    )
    return array(*(feature.cast("int") for feature in features))

"""Defines the kinds of PII, with the candidate pattern and labeler rules for each.

Patterns use Java regex syntax. They are possessive and match only from the start of a run, so long
runs of digits or letters take linear time and don't overflow the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    substring,
    when,
)

from parkcast.llm.columns import let

# Gazetteers, written as regex alternations.
GIVEN_NAMES = (
    "Adam|Ahmed|Alice|Ana|Andrew|Anna|Antonio|Barbara|Bob|Camille|Carlos|Carmen|Charles|Claire|"
    "Daniel|David|Elena|Elizabeth|Emily|Emma|Fatima|Francisco|George|Hannah|Hans|Isabel|James|"
    "Jane|Javier|Jean|Jennifer|Jessica|John|José|Joseph|Juan|Julia|Jürgen|Karen|Klaus|Laura|Linda|"
    "Lisa|Louis|Lucas|Lucía|Manuel|Maria|María|Marie|Mary|Matthew|Michael|Michel|Miguel|Mohammed|"
    "Monika|Nathalie|Nicolas|Olivia|Patricia|Paul|Peter|Philippe|Pierre|Priya|Richard|Robert|"
    "Sabine|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|William|Wolfgang"
)
TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|io|eu|uk|us|ca|au|de|at|ch|fr|be|es|mx|it|nl|in|jp|cn"
)
CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[04-8]|6011|62|65"
CALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE"
KEY_PREFIXES = (
    "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|hf_|sk-|[sr]k_live_|xox[abprs]-"
)
STREET_TYPES = (
    "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Ln|Drive|Court|Place|Way"
)
NOT_A_SURNAME = (
    "Airport|Avenue|Bank|College|Hospital|License|Park|Road|School|Street|University"
)

# Context words indicating that the number or code after them is not PII.
NEGATIVE_CUES = (
    "version|release|build|section|chapter|order|invoice|tracking|serial|part|sku|isbn|commit|"
    "checksum|hash|md5|sha1?|sha256|uuid"
)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    `pattern` extracts candidates from texts that match the `needs` prefilter, and `prior` is the
    expected fraction of true positives. Labelers vote using a validator (`check`), the typical
    format (`shape`), positive and negative gazetteers (`known`, `harmless`) and preceding context
    words (`cues`). If `certain` is set, a candidate that passes `check` is always accepted.
    """

    name: str
    pattern: str
    prior: float
    cues: str
    needs: str = "[0-9]"
    check: Callable[[Column], Column] | None = None
    certain: bool = False
    shape: str | None = None
    known: str | None = None
    harmless: str | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _passes_luhn(value: Column) -> Column:
    def is_valid(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = digits.substr(-position, lit(1)).cast("int") * (2 - position % 2)
            return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), is_valid)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = concat(substring(value, 5, 60), substring(value, 1, 4))
    return (
        aggregate(regexp_extract_all(rotated, lit(r"\w"), 0), lit(0), update_remainder)
        == 1
    )


KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        prior=0.9,
        cues="e-?mail|mailto|contact|write|courriel|correo",
        needs="@",
        check=lambda value: lit(True),
        certain=True,
        shape="^[A-Za-z]",
        known=rf"(?i)\.(?:{TOP_LEVEL_DOMAINS})$",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        prior=0.6,
        cues="ip|address|host|server|client",
        check=_is_valid_ipv4,
        certain=True,
        shape=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
        harmless=r"^(?:0|127|255)\.",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        prior=0.4,
        cues="card|credit|debit|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
        check=_passes_luhn,
        certain=True,
        shape="^[0-9]{4}(?:[ -][0-9]{4}){3}$|^[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}$",
        known=f"^(?:{CARD_ISSUERS})",
        harmless=f"^(?!{CARD_ISSUERS})",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        prior=0.6,
        cues="phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
        check=lambda value: length(_extract_digits(value)).between(9, 15),
        certain=True,
        shape=r"^\+[0-9]{1,3}[ .-]\(?[0-9]{1,4}\)?(?:[ .-][0-9]{2,8}){2,4}$",
        harmless=rf"^\+(?!{CALLING_CODES})",
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"(?![ .-]?[0-9])",
        prior=0.4,
        cues="phone|tel|call|mobile|cell|fax|reach",
        shape=r"^\([2-9][0-9]{2}\) ?[2-9][0-9]{2}-|^[2-9][0-9]{2}-[2-9][0-9]{2}-",
        harmless=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        prior=0.3,
        cues="ssn|social security",
        shape="^(?!000|666|9)...-(?!00)..-(?!0000)",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        prior=0.3,
        cues="iban|account|konto|compte|cuenta",
        check=_passes_mod_97,
        known=f"^(?:{IBAN_COUNTRIES})",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        prior=0.2,
        cues="token|secret|password|passwd|key|apikey|bearer",
        known=f"^(?:{KEY_PREFIXES})",
    ),
    PiiKind(
        "address",
        rf"(?<![\w.,-])[0-9]{{1,5}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}(?:{STREET_TYPES})\b",
        prior=0.3,
        cues="address|lives?|living|resides?|ship|deliver",
        known=" (?:Street|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane)$",
    ),
    PiiKind(
        "birth_date",
        r"(?<![0-9./-])(?:[0-3]?[0-9][./][0-3]?[0-9][./][12][09][0-9]{2}"
        r"|[12][09][0-9]{2}-[01][0-9]-[0-3][0-9])(?![./-]?[0-9])",
        prior=0.15,
        cues="born|birth|birthday|dob|geboren|née?|naissance|nacid[oa]|nacimiento",
    ),
    PiiKind(
        "name",
        r"(?=\p{Lu}\p{Ll}++ \p{Lu})(?<!\p{L})"
        rf"(?:(?:{GIVEN_NAMES}) )?\p{{Lu}}\p{{Ll}}++ (?:\p{{Lu}}\. )?\p{{Lu}}\p{{Ll}}++"
        r"(?! \p{Lu}\p{Ll})",
        prior=0.15,
        cues="mrs?|ms|dr|prof|dear|named?|signed|patient|herr|frau|monsieur|madame|señora?",
        needs="",
        known=f"^(?:{GIVEN_NAMES}) ",
        harmless=rf" (?:{NOT_A_SURNAME})$|^(\S++) \1$",
    ),
)

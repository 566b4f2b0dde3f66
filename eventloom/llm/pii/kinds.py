"""Candidate patterns and supporting signals for PII kinds that a regex alone can't identify."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from eventloom.llm.pii import gazetteers
from eventloom.llm.pii.certain import extract_digits, passes_luhn
from eventloom.llm.pii.gazetteers import words

_NAME = "[A-ZÀ-Þ][a-zß-ÿ]{1,30}"
_TITLE = r"(?:Dr|Frau|Herr|Miss|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.? "
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"


@dataclass(frozen=True)
class Kind:
    """Detection rules for one kind of PII.

    Attributes:
        name: Label given to spans of this kind.
        signs_needed: Minimum number of positive signals needed to corroborate a candidate, for
            kinds whose pattern also matches a lot of non-PII text.
        sign: Prefilter regex, run with RE2, which is much faster than running `pattern`.
        pattern: High-recall regex that finds candidates in texts that pass the prefilter.
        strict: Regex for the standard format.
        cues: Context words that typically precede this kind.
        check: Validator, such as a checksum, that returns None when inconclusive.
        opens: Predicate that checks the start of the lowercased candidate.
        closes: Known last words, in lowercase.
    """

    name: str
    signs_needed: int
    sign: str
    pattern: str
    strict: str | None
    cues: frozenset[str]
    check: Callable[[str], bool | None] | None = None
    opens: Callable[[str], bool] | None = None
    closes: frozenset[str] = frozenset()

    @cached_property
    def finder(self) -> re.Pattern:
        """The compiled `pattern`, restricted to whole-word matches."""
        return re.compile(rf"(?<![\w-])(?:{self.pattern})(?![\w-])")


def _is_valid_iban(text: str) -> bool:
    iban = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _check_ssn(text: str) -> bool | None:
    """Return False for SSNs in ranges that are never issued, otherwise None (inconclusive)."""
    return False if re.match(r"000|666|9|...-?00|.*0000$", text) else None


KINDS = (
    Kind(
        "secret",
        signs_needed=2,
        sign=r"[=:0-9_]|[A-Z]{20}|sk-",
        pattern=r"(?=[\w-]{16})(?=[A-Za-z-]*[0-9_]|A[KS]IA[A-Z]{16}\b)[A-Za-z0-9_-]{16,}+"
        r"""|(?:(?<=[=:])|(?<=[=:][ "'])|(?<=[=:] ["']))(?![a-z]+\b)[\w!@#$%^&*-]{6,}+""",
        strict=r"(?=\D*\d)(?=[^A-Za-z]*[A-Za-z]).{6,}|[A-Z]{20}",
        cues=words(
            "apikey bearer credentials key passphrase passwd password pwd secret token"
        ),
        opens=lambda text: text.startswith(gazetteers.KEY_PREFIXES),
    ),
    Kind(
        "name",
        signs_needed=2,
        sign=f"{_NAME} {_NAME}|{_TITLE}{_NAME}",
        pattern=f"{_TITLE}{_NAME}(?: {_NAME})?|{_NAME} {_NAME}(?! {_NAME})",
        strict=f"{_TITLE}.*",
        cues=words(
            "author contact dear monsieur name named nom nombre patient regards signed"
        ),
        opens=lambda text: not gazetteers.GIVEN_NAMES.isdisjoint(text.split()[:-1]),
        closes=gazetteers.FAMILY_NAMES,
    ),
    Kind(
        "address",
        signs_needed=2,
        sign="[0-9] [A-ZÀ-Þ]",
        pattern=f"[0-9]{{1,5}}(?: {_NAME}){{2,4}}",
        strict=f"[1-9][0-9]{{0,3}}(?: {_NAME}){{2,3}}",
        cues=words("address adresse deliver dirección live lives resides ship"),
        closes=gazetteers.STREET_TYPES,
    ),
    Kind(
        "birthday",
        signs_needed=1,
        sign="[0-9]{4}",
        pattern=r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
        rf"|(?:[0-9]{{1,2}} {_MONTH}|{_MONTH} [0-9]{{1,2}},?) [0-9]{{4}}",
        strict=None,
        cues=words("birth birthday born dob geboren nacimiento naissance"),
    ),
    Kind(
        "tel",
        signs_needed=0,
        sign="[0-9]{2}",
        pattern=r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}"
        r"|0[0-9]{1,4}(?:[ /-][0-9]{2,8}){1,4}",
        strict=r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d(?: \d\d){4}",
        cues=words(
            "call cell fax mobile phone tel telefon telephone teléfono téléphone"
        ),
    ),
    Kind(
        "ssn",
        signs_needed=0,
        sign="[0-9]{4}",
        pattern="[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{9}",
        strict=r"(?!000|666|9)\d+-\d+-\d+",
        cues=words("security social ssn taxpayer"),
        check=_check_ssn,
    ),
    Kind(
        "iban",
        signs_needed=2,
        sign="[A-Z]{2}[0-9]{2}",
        pattern="[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        strict=r"(?:\w ?){15,34}",
        cues=words("account compte cuenta iban konto transfer"),
        check=_is_valid_iban,
        opens=lambda text: text[:2] in gazetteers.IBAN_COUNTRY_CODES,
    ),
    Kind(
        "account",
        signs_needed=2,
        sign="[0-9]{4}",
        pattern="[0-9]{4}(?:[ -]?[0-9]){9,15}",
        strict=r"3[47]\d\d[ -]?\d{6}[ -]?\d{5}|[2-6]\d{3}(?:[ -]?\d{4}){3}",
        cues=words(
            "account amex card carte credit debit karte mastercard tarjeta visa"
        ),
        check=lambda text: passes_luhn(extract_digits(text)),
    ),
    Kind(
        "device",
        signs_needed=0,
        sign=":[0-9A-Fa-f]*:",
        pattern="[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}",
        strict=r"\w\w(?::\w\w){5}|\w+(?::\w+){7}|\w{4}(?::\w+)*::.*",
        cues=words("address client host ip ipv6 mac"),
    ),
    Kind(
        "mailbox",
        signs_needed=0,
        sign=r"[\[(]at[\])]",
        pattern=rf"[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,8}}",
        strict=r".*[\[(]dot[\])].*",
        cues=words("contact email mail write"),
        closes=gazetteers.TOP_LEVEL_DOMAINS,
    ),
)

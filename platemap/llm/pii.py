"""Format-preserving PII pseudonymization using only built-in Spark functions.

Each value is matched by regex, validated, and encoded as a mixed-radix number that can only
represent valid values of its format. A keyed Feistel network permutes that number, and the result
is written back in the original format. Equal values therefore get the same pseudonym in every
document, distinct values never collide, and the mapping is reversible with the key. No lookup
table, shuffle or Python worker is required.
"""

import hashlib
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemap.llm.columns import let
from platemap.llm.feistel import MAX_DIGITS, permute
from platemap.llm.texts import doc_id

Cipher = Callable[[Column, Column], Column]

# Each character of an email local part or phone number is replaced by one from the same alphabet.
# Characters outside these alphabets are left unchanged.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)

# Dates are permuted within the 400 years starting in 1800, which span 189 * 773 days.
_FIRST_DAY = "1800-01-01"
_DAY_RADICES = (189, 773)
_YEAR = r"(?:1[89]|2[01])\d\d"

# Every format can represent a fifth of all dates, so a cycle walk this long fails once in 10^24.
_MAX_CYCLE_WALK_STEPS = 256


@dataclass(frozen=True)
class PiiFormat:
    """A PII type with its regex and its pseudonymizer, which returns null for invalid values."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Cipher], Column]


def _pseudonymize_characters(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize letters and digits, preserving case and punctuation."""
    alphabets = F.lit([*_ALPHABETS, *(alphabet.upper() for alphabet in _ALPHABETS[1:])])
    characters = F.regexp_extract_all(value, F.lit("."), 0)

    def find_alphabet(character: Column) -> Column:
        matching = F.filter(alphabets, lambda alphabet: F.contains(alphabet, character))
        return F.coalesce(F.get(matching, 0), character)

    def encrypt_characters(char_alphabets: Column) -> Column:
        digits = F.zip_with(
            characters,
            char_alphabets,
            lambda char, alphabet: F.position(char, alphabet) - 1,
        )
        radices = F.transform(char_alphabets, lambda alphabet: F.length(alphabet))
        encrypted = let(radices, lambda sizes: cipher(digits, sizes))
        new_chars = F.zip_with(
            char_alphabets,
            encrypted,
            lambda alphabet, i: F.substring(alphabet, i + 1, 1),
        )
        return F.array_join(new_chars, "")

    return let(F.transform(characters, find_alphabet), encrypt_characters)


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize the local part of an email address, preserving the domain."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    return F.concat(_pseudonymize_characters(local_part, cipher), F.lit("@"), domain)


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a phone number of 8 to 15 digits, preserving the country code.

    If no separator follows the country code, only its first digit is preserved.
    """
    country_code = F.regexp_extract(value, r"^(\+\d{1,3}(?=\D)|\+\d|)", 1)
    digits = F.regexp_replace(value, r"\D", "")
    prefix_len = F.greatest(F.length(country_code) - 1, F.lit(0))
    encrypted = F.concat(
        F.left(digits, prefix_len),
        _pseudonymize_characters(F.substr(digits, prefix_len + 1), cipher),
    )
    return F.when(
        F.length(digits).between(8, 15), _replace_preserving_format(value, encrypted)
    )


def _pseudonymize_account(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an account number, preserving its Luhn remainder.

    The result passes the Luhn check for card numbers if and only if the input does.
    """

    def luhn_sum(digits: Column) -> Column:
        terms = F.transform(
            F.reverse(digits),
            lambda digit, i: F.when((i % 2 == 0) | (digit == 9), digit).otherwise(
                digit * 2 % 9
            ),
        )
        return F.aggregate(terms, F.lit(0), lambda total, term: total + term)

    def encrypt_digits(digits: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            check_digit = F.pmod(
                luhn_sum(digits) - luhn_sum(F.array_append(payload, 0)), F.lit(10)
            )
            return F.array_join(
                F.array_append(payload, check_digit).cast("array<string>"), ""
            )

        size = F.size(digits) - 1
        return let(
            cipher(F.slice(digits, 1, size), F.array_repeat(F.lit(10), size)),
            append_check_digit,
        )

    return _replace_preserving_format(
        value, let(_extract_integers(value, r"\d"), encrypt_digits)
    )


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a valid IBAN, preserving the country code and recomputing the check digits."""

    def compute_check_digits(account: Column) -> Column:
        def update_remainder(remainder: Column, character: Column) -> Column:
            return F.concat(remainder, F.conv(character, 36, 10)).cast("int") % 97

        rotated = F.concat(account, F.substring(value, 1, 2), F.lit("00"))
        remainder = F.aggregate(
            F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_remainder
        )
        return F.format_string("%02d", 98 - remainder)

    account = F.replace(F.substr(value, F.lit(5)), F.lit(" "))
    encrypted = let(
        _pseudonymize_characters(account, cipher),
        lambda new_account: F.concat(
            F.substring(value, 1, 2), compute_check_digits(new_account), new_account
        ),
    )
    is_valid = compute_check_digits(account) == F.substring(value, 3, 2)
    return F.when(is_valid, _replace_preserving_format(value, encrypted, r"\w"))


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a valid SSN: no part is zero, and the area is below 900 and not 666."""
    area, group, serial = (F.get(_extract_integers(value), part) for part in range(3))

    def format_ssn(encrypted: Column) -> Column:
        new_area = encrypted[0] + 1 + (encrypted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, encrypted[1] + 1, encrypted[2] + 1
        )

    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(is_valid, let(cipher(digits, F.lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IPv4 address with octets up to 255, preserving each octet's digit count."""

    def encrypt_octets(octets: Column) -> Column:
        def select_by_width(*choices: int) -> Column:
            return F.transform(
                octets, lambda n: F.get(F.lit(list(choices)), F.length(n) - 1)
            )

        lower_bounds = select_by_width(0, 10, 100)
        radices = select_by_width(10, 90, 156)
        encrypted = cipher(
            F.zip_with(octets, lower_bounds, lambda octet, low: octet - low), radices
        )
        new_octets = F.zip_with(
            encrypted, lower_bounds, lambda digit, low: (digit + low).cast("string")
        )
        return F.when(F.array_max(octets) <= 255, F.array_join(new_octets, "."))

    return let(_extract_integers(value), encrypt_octets)


def _make_date_pseudonymizer(*fields: str) -> Callable[[Column, Cipher], Column]:
    """Build a function that maps valid dates to valid dates, written in the order of ``fields``.

    When the year comes last, a month above 12 means that day and month are swapped. Swapped formats
    and formats with a single-digit day or month cannot represent every date. For these, the
    permutation is repeated until the result fits (cycle walking; Black and Rogaway, 2002), so the
    same date may get different pseudonyms in different formats.
    """
    year_idx, month_idx, day_idx = (
        fields.index(field) for field in ("yyyy", "MM", "dd")
    )

    def pseudonymize_date(value: Column, cipher: Cipher) -> Column:
        def encrypt_parts(parts: Column) -> Column:
            is_swapped = (parts[month_idx].cast("int") > 12) & F.lit(year_idx > 0)
            order = F.when(is_swapped, F.lit([1, 0, 2])).otherwise(F.lit([0, 1, 2]))
            year, month, day = (
                F.get(parts, order[i]) for i in (year_idx, month_idx, day_idx)
            )

            def fits_format(date: Column) -> Column:
                return (
                    (F.length(F.month(date)) <= F.length(month))
                    & (F.length(F.day(date)) <= F.length(day))
                    & (~is_swapped | (F.day(date) > 12))
                )

            def cycle_walk_step(date: Column, step: Column) -> Column:
                return F.when((step > 1) & fits_format(date), date).otherwise(
                    _permute_date(date, cipher)
                )

            def format_date(date: Column) -> Column:
                field_values = {
                    "yyyy": F.year(date),
                    "MM": F.month(date),
                    "dd": F.day(date),
                }
                new_parts = F.array(
                    *(field_values[field].cast("string") for field in fields)
                )
                padded = F.zip_with(
                    order,
                    parts,
                    lambda i, part: F.lpad(new_parts[i], F.length(part), "0"),
                )
                return _replace_preserving_format(value, F.array_join(padded, ""))

            date = F.concat_ws("-", year, month, day).try_cast("date")
            n_steps = F.when(
                is_swapped | (F.length(value) < 10), _MAX_CYCLE_WALK_STEPS
            ).otherwise(1)
            encrypted = F.aggregate(
                F.sequence(F.lit(1), n_steps), date, cycle_walk_step, format_date
            )
            return F.when(date.isNotNull(), encrypted)

        return let(F.split(value, r"\D"), encrypt_parts)

    return pseudonymize_date


def _permute_date(date: Column, cipher: Cipher) -> Column:
    epoch = F.lit(_FIRST_DAY).cast("date")
    radix = _DAY_RADICES[1]
    day_offset = F.datediff(date, epoch)
    encrypted = cipher(
        F.array(F.floor(day_offset / radix), day_offset % radix),
        F.lit(list(_DAY_RADICES)),
    )
    return let(
        encrypted, lambda digits: F.date_add(epoch, digits[0] * radix + digits[1])
    )


def _extract_integers(value: Column, pattern: str = r"\d+") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _replace_preserving_format(
    value: Column, replacements: Column, char_class: str = r"\d"
) -> Column:
    """Replace the characters of ``value`` matching ``char_class`` with ``replacements``, in order."""

    def interleave(new_chars: Column) -> Column:
        separators = F.split(value, char_class)
        return F.transform(
            separators, lambda sep, i: F.concat(sep, F.substring(new_chars, i + 1, 1))
        )

    return F.array_join(let(replacements, interleave), "")


def _with_number_boundaries(pattern: str, end: str = r"(?![A-Za-z0-9]|\.\d)") -> str:
    """Wrap ``pattern`` so it cannot match inside a longer word, number or decimal fraction."""
    return rf"(?<![A-Za-z0-9])(?<!\d\.)(?:{pattern}){end}"


_EMAIL = rf"[\p{{L}}\d._%+-]{{1,{MAX_DIGITS}}}+" + r"@[\p{L}\d.-]{1,253}\.\p{L}{2,}"
_OCTET = r"(?:0|[1-9]\d{0,2})"
_CARD = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
_NORTH_AMERICAN_PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
_INTERNATIONAL_PHONE = (
    r"\+\d(?:[ .-]?\(\d\)[ .-]?\d|[ .-]?\(?\d|\)[ .-]?\d){7,14}(?![-/]\d)"
)

# Supported PII formats, in the order they are tried at each position in the text.
FORMATS = (
    PiiFormat("email", _EMAIL, _pseudonymize_email),
    PiiFormat(
        "iban",
        _with_number_boundaries(r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?"),
        _pseudonymize_iban,
    ),
    PiiFormat(
        "ip_address",
        _with_number_boundaries(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "social_security",
        _with_number_boundaries(r"\d{3}-\d\d-\d{4}"),
        _pseudonymize_ssn,
    ),
    PiiFormat(
        "date",
        _with_number_boundaries(rf"{_YEAR}[-/]\d\d[-/]\d\d", r"(?!\d)"),
        _make_date_pseudonymizer("yyyy", "MM", "dd"),
    ),
    PiiFormat(
        "date",
        _with_number_boundaries(rf"\d\d?/\d\d?/{_YEAR}"),
        _make_date_pseudonymizer("MM", "dd", "yyyy"),
    ),
    PiiFormat(
        "date",
        _with_number_boundaries(rf"\d\d?[.-]\d\d?[.-]{_YEAR}"),
        _make_date_pseudonymizer("dd", "MM", "yyyy"),
    ),
    PiiFormat("account", _with_number_boundaries(_CARD), _pseudonymize_account),
    PiiFormat(
        "phone",
        _with_number_boundaries(f"{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}"),
        _pseudonymize_phone,
    ),
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text`` and the ``pseudonyms`` used in each row.

    ``pseudonyms`` lists each replacement's ``kind`` and ``pseudonym`` in order of appearance. Values
    that fail validation, such as 30 February, are left unchanged. Null and empty texts pass through
    with no pseudonyms. Duplicate rows and null ids are processed normally, extra columns are
    ignored, and empty input produces empty output.

    The query plan contains a digest of ``key``, so plans and event logs are as sensitive as the key.
    """
    pseudonymized = F.inline(
        F.array(_rewrite_pii(F.col("text").cast("string"), key, inverse=False))
    )
    return docs.select(doc_id(), pseudonymized)


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """Rewrite ``text`` as in ``pseudonymize``, preserving all rows and other columns."""
    return docs.withColumn(
        "text", _rewrite_pii(F.col("text").cast("string"), key, False)["text"]
    )


def restore(text: Column, key: str) -> Column:
    """Recover the original text from the output of ``pseudonymize``, given the same key."""
    return _rewrite_pii(text, key, inverse=True)["text"]


def _rewrite_pii(text: Column, key: str, inverse: bool) -> Column:
    if not key:
        raise ValueError("pseudonyms need a key")
    key_digest = hashlib.sha256(key.encode()).hexdigest()

    def build_replacement(value: Column) -> Column:
        def try_format(pii_format: PiiFormat) -> Column:
            cipher = partial(
                permute, key=F.lit(f"{key_digest}|{pii_format.kind}"), inverse=inverse
            )
            new_value = pii_format.rewrite(value, cipher)
            replacement = F.struct(
                F.lit(pii_format.kind).alias("kind"), new_value.alias("pseudonym")
            )
            return F.when(value.rlike(f"^(?:{pii_format.pattern})$"), replacement)

        return F.coalesce(*map(try_format, FORMATS))

    # Any word could start an email address, so only search for emails in texts containing an @. All
    # other formats start with one of a few characters, so a lookahead skips most positions.
    email_pattern, number_pattern = FORMATS[0].pattern, "|".join(
        pii_format.pattern for pii_format in FORMATS[1:]
    )
    number_pattern = rf"(?=[\d+(A-Z])(?:{number_pattern})"

    def search(regex_fn: Callable[[str], Column]) -> Column:
        return F.when(
            text.contains("@"), regex_fn(f"{email_pattern}|{number_pattern}")
        ).otherwise(regex_fn(number_pattern))

    def build_result(values: Column, replacements: Column) -> Column:
        unmatched_parts = search(lambda pattern: F.split(text, pattern))
        new_values = F.zip_with(
            replacements,
            values,
            lambda r, original: F.coalesce(r["pseudonym"], original),
        )
        new_text = F.array_join(
            F.zip_with(unmatched_parts, new_values, lambda a, b: F.concat_ws("", a, b)),
            "",
        )
        return F.struct(
            F.when(F.size(values) > 0, new_text).otherwise(text).alias("text"),
            F.filter(replacements, lambda r: r["pseudonym"].isNotNull()).alias(
                "pseudonyms"
            ),
        )

    matches = search(lambda pattern: F.regexp_extract_all(text, F.lit(pattern), 0))
    return let(
        F.when(text.rlike(r"[\d@]"), matches).otherwise(F.array()),
        lambda values: let(
            F.transform(values, build_replacement),
            lambda replacements: build_result(values, replacements),
        ),
    )

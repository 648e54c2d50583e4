"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each valid value is ranked within its format's domain, the rank is encrypted with a keyed Feistel permutation, and
the value at the new rank replaces the original in the same layout. Equal values therefore get equal pseudonyms
across documents and distinct values get distinct ones, without a lookup table. As with any random permutation,
a value maps to itself with probability 1 / domain size.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.arrays import let, cumulative_sum
from martwright.llm.corpus import pack_rows, unpack_rows
from martwright.llm.feistel import permute, integer_divide
from martwright.session import runs_on_one_machine

# Maps (rank, domain size, tweak) to the encrypted rank. The tweak is a string that provides domain separation.
Cipher = Callable[[Column, Column, Column], Column]

SECRET_KEY_CONF = "spark.martwright.pseudonymSecret"
# Anyone can reverse pseudonyms made with this key, so never use it on real personal data.
INSECURE_DEV_KEY = "not a secret"
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

_ROUNDS = 10
_POWERS_OF_TEN = [10**exponent for exponent in range(19)]
# The rank of a chunk with this many letters still fits in a long.
_CHUNK_LENGTH = 12


@dataclass(frozen=True)
class PiiFormat:
    """A PII type with its regex pattern and its pseudonym function, which returns null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]


def _pseudonymise_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a Luhn-valid card number, keeping the first (industry) digit and recomputing the check digit."""

    def encrypt(digits: Column) -> Column:
        body = _encrypt_digits(
            digits.substr(F.lit(2), F.length(digits) - 2), cipher, F.lit("card")
        )
        payload = F.concat(F.left(digits, F.lit(1)), body)
        card_number = let(
            payload,
            lambda x: F.concat(
                x, F.pmod(-_luhn_sum(F.concat(x, F.lit("0"))), 10).cast("string")
            ),
        )
        return F.when(_luhn_sum(digits) % 10 == 0, _fill_template(value, card_number))

    return let(_extract_digits(value), encrypt)


def _pseudonymise_iban(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an IBAN that passes the mod-97 check, keeping the country code and recomputing the check digits."""
    compact = F.replace(value, F.lit(" "))
    country = compact.substr(1, 2)
    check_digits = compact.substr(3, 2)
    account = F.substr(compact, F.lit(5))

    def compute_check_digits(bban: Column) -> Column:
        char_values = F.transform(
            F.split(F.concat(bban, country, F.lit("00")), ""),
            lambda char: F.conv(char, 36, 10),
        )
        remainder = F.aggregate(
            char_values,
            F.lit(0),
            lambda acc, x: F.concat(acc.cast("string"), x).cast("int") % 97,
        )
        return F.lpad((98 - remainder).cast("string"), 2, "0")

    iban = let(
        _encrypt_alphanumeric(account, cipher, country),
        lambda bban: F.concat(country, compute_check_digits(bban), bban),
    )
    is_valid = (F.length(compact) >= 15) & (
        compute_check_digits(account) == check_digits
    )
    return F.when(is_valid, _fill_template(value, iban, "[A-Z0-9]"))


def _pseudonymise_ssn(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an SSN with an area from 001 to 899 (excluding 666) and non-zero group and serial numbers."""
    area, group, serial = (
        F.split(value, "-")[index].cast("bigint") for index in range(3)
    )
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    ranks = F.array(area - 1 - (area > 666).cast("bigint"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    return F.when(
        is_valid,
        let(
            _encrypt_mixed_radix(ranks, F.lit([898, 99, 9999]), cipher, F.lit("ssn")),
            format_ssn,
        ),
    )


def _pseudonymise_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an 8 to 15 digit number. A delimited country code is kept, so pseudonyms match with or without it."""
    country_code = F.regexp_extract(value, r"^(\+\d{1,3}(?!\d))?", 0)
    national = F.substr(value, F.length(country_code) + 1)
    encrypted = _fill_template(
        national, _encrypt_digits(_extract_digits(national), cipher, F.lit("phone"))
    )
    return F.when(
        F.length(_extract_digits(value)).between(8, 15),
        F.concat(country_code, encrypted),
    )


def _pseudonymise_ipv4(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an address of four octets up to 255 without leading zeros, preserving each octet's digit count."""
    octets = F.split(value, r"\.")

    def lower_bound(octet: Column) -> Column:
        return F.element_at(F.lit([0, 10, 100]), F.length(octet))

    ranks = F.transform(octets, lambda octet: octet.cast("bigint") - lower_bound(octet))
    radices = F.transform(
        octets, lambda octet: F.element_at(F.lit([10, 90, 156]), F.length(octet))
    )
    encrypted = F.zip_with(
        _encrypt_mixed_radix(ranks, radices, cipher, F.lit("ipv4")),
        octets,
        lambda rank, octet: rank + lower_bound(octet),
    )
    is_valid = F.forall(
        octets, lambda octet: octet.cast("int").between(lower_bound(octet), 255)
    )
    return F.when(is_valid, F.array_join(encrypted.cast("array<string>"), "."))


def _make_date_pseudonymiser(date_format: str) -> Callable[[Column, Cipher], Column]:
    """Build a pseudonymiser for dates from ``FIRST_DAY`` to ``LAST_DAY``. Dates map consistently across formats."""

    def pseudonymise_date(value: Column, cipher: Cipher) -> Column:
        n_days = (LAST_DAY - FIRST_DAY).days + 1
        rank = F.datediff(F.try_to_date(value, date_format), F.lit(FIRST_DAY))
        encrypted = F.date_add(
            F.lit(FIRST_DAY), cipher(rank, F.lit(n_days), F.lit("date")).cast("int")
        )
        return F.when(
            rank.between(0, n_days - 1), F.date_format(encrypted, date_format)
        )

    return pseudonymise_date


def _pseudonymise_email(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise the local part of an address. Non-ASCII letters map to ASCII letters, so collisions are possible."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    return F.concat(
        _encrypt_alphanumeric(local_part, cipher, F.lower(domain)), F.lit("@"), domain
    )


# Formats in priority order: if two match at the same position, the first is used.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,63}",
        _pseudonymise_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    PiiFormat(
        "card",
        r"[1-9]\d{12,18}|[1-9]\d{3}(?:(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _pseudonymise_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        _pseudonymise_phone,
    ),
    PiiFormat("phone", r"\+\d(?:[ .-]?\d){7,14}", _pseudonymise_phone),
    PiiFormat("ipv4", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymise_ipv4),
    PiiFormat("date", r"\d{4}-\d\d-\d\d", _make_date_pseudonymiser("yyyy-MM-dd")),
    PiiFormat("date", r"\d\d/\d\d/\d{4}", _make_date_pseudonymiser("MM/dd/yyyy")),
    PiiFormat("date", r"\d\d\.\d\d\.\d{4}", _make_date_pseudonymiser("dd.MM.yyyy")),
)


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace the PII in ``text`` and add ``replaced``, an array of spans with ``kind``, ``start`` and ``end``.

    Pseudonyms preserve length, so the offsets (zero-based code points, end exclusive) apply to both input and output.
    Values that fail validation or are part of a longer word or number are left unchanged. Null text stays null,
    with an empty array. Anyone with ``key`` or access to the job's query plan can reverse the replacement.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    cipher = _make_cipher(key)
    pii_pattern = rf"(?<![\p{{L}}\d])(?:{'|'.join(fmt.pattern for fmt in formats)})(?![\p{{L}}\d])"
    text = F.col("text")

    def build_replacement(value: Column) -> Column:
        def try_format(fmt: PiiFormat) -> Column:
            replacement = F.struct(
                F.lit(fmt.kind).alias("kind"), fmt.pseudonym(value, cipher).alias("new")
            )
            return F.when(value.rlike(f"^(?:{fmt.pattern})$"), replacement)

        return F.coalesce(*map(try_format, formats))

    def build_span(replacement: Column, end: Column) -> Column:
        kind = replacement["kind"]
        start = end - F.length(replacement["new"])
        return F.when(
            start.isNotNull(),
            F.struct(kind.alias("kind"), start.alias("start"), end.alias("end")),
        )

    def apply_replacements(matches: Column) -> Column:
        gaps = matches["gaps"]
        values = matches["values"]
        replacements = matches["verdicts"]
        new_values = F.zip_with(
            replacements,
            values,
            lambda replacement, value: F.coalesce(replacement["new"], value),
        )
        end_offsets = cumulative_sum(
            F.transform(
                values, lambda value, index: F.length(gaps[index]) + F.length(value)
            )
        )
        return F.struct(
            F.array_join(
                F.zip_with(
                    gaps, new_values, lambda gap, value: F.concat_ws("", gap, value)
                ),
                "",
            ).alias("text"),
            F.array_compact(F.zip_with(replacements, end_offsets, build_span)).alias(
                "replaced"
            ),
        )

    def pseudonymise_matches(values: Column) -> Column:
        gaps = F.split(text, pii_pattern)
        replacements = F.transform(values, build_replacement)
        matches = F.struct(
            gaps.alias("gaps"), values.alias("values"), replacements.alias("verdicts")
        )
        return F.when(F.size(values) > 0, let(matches, apply_replacements))

    pseudonymised = pack_rows(
        docs,
        clean=let(
            F.regexp_extract_all(text, F.lit(pii_pattern), 0), pseudonymise_matches
        ),
    )
    return unpack_rows(
        pseudonymised,
        text=F.coalesce("clean.text", "row.text"),
        replaced=F.coalesce("clean.replaced", F.array()),
    )


def get_secret_key(spark: SparkSession) -> str:
    """Read the key from the session config. Only a local session may omit it and use the public development key."""
    key = spark.conf.get(SECRET_KEY_CONF, None)
    if key is None and not runs_on_one_machine(spark):
        raise RuntimeError(f"Set {SECRET_KEY_CONF} to a secret key.")
    return key or INSECURE_DEV_KEY


def _make_cipher(key: str) -> Cipher:
    secret = F.lit(hashlib.sha256(key.encode()).hexdigest())

    def cipher(rank: Column, domain_size: Column, tweak: Column) -> Column:
        def round_function(round_index: Column, half: Column) -> Column:
            digest = F.sha2(
                F.concat_ws("|", secret, round_index, half, domain_size, tweak), 256
            )
            return F.conv(digest.substr(1, 15), 16, 10).cast("bigint")

        return permute(rank, domain_size, round_function, _ROUNDS)

    return cipher


def _encrypt_mixed_radix(
    ranks: Column, domain_sizes: Column, cipher: Cipher, tweak: Column
) -> Column:
    """Encrypt ``ranks`` as a single mixed-radix number, where ``ranks[i] < domain_sizes[i]``."""

    def accumulate(acc: Column, place: Column) -> Column:
        rank, radix = place["rank"], place["count"]
        return F.array(acc[0] * radix + rank, acc[1] * radix)

    def to_digits(number: Column, radices: Column) -> Column:
        def extract_digit(digits: Column, radix: Column) -> Column:
            return F.concat(
                F.array(integer_divide(digits[0], radix), digits[0] % radix),
                F.slice(digits, 2, F.size(digits)),
            )

        return F.slice(
            F.aggregate(F.reverse(radices), F.array(number), extract_digit),
            2,
            F.size(radices),
        )

    def encrypt(radices: Column) -> Column:
        places = F.zip_with(
            ranks,
            radices,
            lambda rank, radix: F.struct(rank.alias("rank"), radix.alias("count")),
        )
        rank_and_size = F.aggregate(
            places, F.lit([0, 1]).cast("array<bigint>"), accumulate
        )
        return to_digits(
            let(rank_and_size, lambda pair: cipher(pair[0], pair[1], tweak)), radices
        )

    return let(domain_sizes, encrypt)


def _encrypt_digits(digits: Column, cipher: Cipher, tweak: Column) -> Column:
    def encrypt(plaintext: Column) -> Column:
        encrypted = cipher(
            plaintext.cast("bigint"), F.lit(_POWERS_OF_TEN)[F.length(plaintext)], tweak
        )
        return F.lpad(encrypted.cast("string"), F.length(plaintext), F.lit("0"))

    return let(digits, encrypt)


def _encrypt_alphanumeric(plaintext: Column, cipher: Cipher, tweak: Column) -> Column:
    """Encrypt letters to letters of the same case and digits to digits, leaving other characters unchanged.

    Long values are encrypted in chunks, with all preceding ciphertext included in each chunk's tweak.
    """

    def get_alphabet(char: Column) -> Column:
        return (
            F.when(char.rlike(r"\d"), string.digits)
            .when(char.rlike(r"\p{Lu}"), string.ascii_uppercase)
            .when(char.rlike(r"\p{L}"), string.ascii_lowercase)
            .otherwise(char)
        )

    def get_rank(char: Column, alphabet: Column) -> Column:
        return F.pmod(
            F.ascii(F.lower(char)) - F.ascii(F.lower(alphabet)), F.length(alphabet)
        )

    def append_chunk(ciphertext: Column, chunk: Column) -> Column:
        def encrypt_chunk(alphabets: Column) -> Column:
            radices = F.transform(alphabets, lambda alphabet: F.length(alphabet))
            ranks = F.zip_with(F.split(chunk, ""), alphabets, get_rank)
            encrypted = _encrypt_mixed_radix(
                ranks, radices, cipher, F.concat(tweak, F.lit("|"), F.lower(ciphertext))
            )
            return F.array_join(
                F.zip_with(
                    alphabets,
                    encrypted,
                    lambda alphabet, rank: F.substr(alphabet, rank + 1, F.lit(1)),
                ),
                "",
            )

        return F.concat(
            ciphertext,
            let(F.transform(F.split(chunk, ""), get_alphabet), encrypt_chunk),
        )

    return F.aggregate(
        F.regexp_extract_all(plaintext, F.lit(f".{{1,{_CHUNK_LENGTH}}}"), 0),
        F.lit(""),
        append_chunk,
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _luhn_sum(digits: Column) -> Column:
    doubled = F.lit([sum(divmod(2 * digit, 10)) for digit in range(10)])
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    terms = F.transform(
        reversed_digits,
        lambda digit, index: F.when(index % 2 == 0, digit).otherwise(doubled[digit]),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)


def _fill_template(
    template: Column, chars: Column, slot_pattern: str = r"\d"
) -> Column:
    """Replace each character in ``template`` that matches ``slot_pattern`` with the next character from ``chars``."""
    segments = F.zip_with(
        F.split(template, slot_pattern),
        F.split(chars, ""),
        lambda gap, char: F.concat_ws("", gap, char),
    )
    return F.array_join(segments, "")

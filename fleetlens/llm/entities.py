"""PII entity types, each with a detection pattern and a generator of format-preserving surrogates.

Everything here builds Spark expressions. Each pattern either fails within a bounded distance or consumes everything
it has scanned, so matching runs in linear time on any input.
"""

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.llm.expressions import array_sum, let

# Uncased letters do not continue a word: Chinese, Japanese and Thai put no spaces around addresses or numbers.
WORD_START = r"(?<![\p{LC}\p{N}])"

# A character matching a pattern is replaced from the paired alphabet. Vowels map to vowels to keep names pronounceable.
_ALPHABETS = (
    (r"\d", "0123456789"),
    ("[aeiouyà-åè-ïò-öù-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгджзклмнпрстфхчш"),
    ("[αεηιουωάέήίόύώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρστφχ"),
    (r"\p{IsArabic}", "ابتجحدرسعفكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטילמנסרשת"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमयरलवसह"),
    (r"\p{IsHangul}", "김이박최정강조윤장임민서준지현우"),
    (r"\p{IsHiragana}", "あいうかきこさしたなのはまみやり"),
    (r"\p{IsKatakana}", "アイウカキコサシタナノハマミヤリ"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵周吴文明华国平林"),
    (r"\p{L}", "abcdefghijklmnopqrstuvwxyz"),
)
_HEXADECIMAL = ((r"\d", "0123456789"), ("[a-f]", "abcdef"))
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[opsu]_|xox[abp]-|[sp]k_(?:live|test)_|sk-|eyJ)(?=[A-Za-z0-9])"
_KEY_BLOCK = "-----BEGIN [A-Z ]{0,32}PRIVATE KEY(?: BLOCK)?-----"
_BASE64 = r"[A-Za-z\d+/=]"
_BREAK = r"(?:\s|\\[nr])*+"
_KEY_LABEL = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}+"
# A phone number's country code and trunk prefix (leading zero).
_DIALLING_PREFIX = r"^(?:\+(?:\d{1,3}(?=\D)|[17]|\d\d)|1(?=\D))?\D*0?"


@dataclass(frozen=True)
class RandomDraw:
    """Seeded randomness for one attempt. A surrogate gets ``extra`` characters if its format has run out of values."""

    key: str
    seed: Column
    extra: Column

    def number(self, position: Column, upper_bound: Column | int) -> Column:
        return F.pmod(F.xxhash64(self.seed, position), F.lit(upper_bound)).cast("int")

    def like(
        self, text: Column, alphabets: tuple[tuple[str, str], ...] = _ALPHABETS
    ) -> Column:
        """Replace each letter and digit in ``text`` with a random one of the same script, character class and case."""

        def replace_char(char: Column, position: Column) -> Column:
            lowercase = F.lower(char)
            random_int = self.number(position, 2**30)
            candidates = F.coalesce(
                *[
                    F.when(lowercase.rlike(pattern), alphabet)
                    for pattern, alphabet in alphabets
                ],
                char,
            )
            replacement = let(
                candidates,
                lambda chars: F.substr(
                    chars, random_int % F.length(chars) + 1, F.lit(1)
                ),
            )
            return F.when(char == lowercase, replacement).otherwise(
                F.upper(replacement)
            )

        padded = F.concat(
            text,
            F.repeat(F.regexp_extract(text, r"([\p{L}\d])[^\p{L}\d]*$", 1), self.extra),
        )
        return F.array_join(F.transform(_split_chars(padded), replace_char), "")


@dataclass(frozen=True)
class EntityType:
    """A type of identifier. Mentions that match ``pattern`` and share a ``canonical`` form are the same entity.

    ``invent`` generates a surrogate for the canonical form, and ``render`` formats it to match a given mention.
    ``confirm`` can reject a mention using checks that a regex cannot express.
    """

    pattern: str
    invent: Callable[[Column, RandomDraw], Column]
    canonical: Callable[[Column], Column] = lambda mention: mention
    render: Callable[[Column, Column], Column] = lambda mention, surrogate: surrogate
    confirm: Callable[[Column], Column] = lambda mention: F.lit(True)


def keyed_seed(key: str, *parts: Column) -> Column:
    """Return an HMAC-style nested digest of ``parts`` keyed by ``key``. Query plans expose enough to recompute it."""
    outer_key, inner_key = (
        hashlib.sha256(f"{label}:{key}".encode()).hexdigest()
        for label in ("outer", "inner")
    )
    return F.sha2(
        F.concat(
            F.lit(outer_key), F.sha2(F.concat_ws("\n", F.lit(inner_key), *parts), 256)
        ),
        256,
    )


def _generate_email(value: Column, draw: RandomDraw) -> Column:
    """Generate an email address, mapping each domain to a consistent surrogate and keeping the top-level domain."""
    domain = F.regexp_extract(value, r"(@.*\.)", 1)
    domain_draw = RandomDraw(draw.key, keyed_seed(draw.key, domain), F.lit(0))
    local_part = draw.like(F.substring_index(value, "@", 1))
    return F.concat(
        local_part, domain_draw.like(domain), F.substring_index(value, ".", -1)
    )


def _append_luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (2 - position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    total = array_sum(F.transform(_split_chars(F.reverse(digits)), weight_digit))
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _is_card_number(mention: Column) -> Column:
    """Accept grouped card numbers even with a typo. Ungrouped ones need a valid network digit and Luhn check digit."""
    is_valid = mention.rlike("^[2-6]") & (
        _append_luhn_digit(F.left(mention, F.length(mention) - 1)) == mention
    )
    return F.when(mention.rlike(r"\D"), True).otherwise(is_valid)


def _generate_card_number(value: Column, draw: RandomDraw) -> Column:
    """Generate a card number with the same network digit and a valid Luhn check digit."""
    return let(
        F.concat(F.substring(value, 1, 1), draw.like(F.substr(value, F.lit(3)))),
        _append_luhn_digit,
    )


def _generate_iban(value: Column, draw: RandomDraw) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = F.substring(value, 1, 2)

    def accumulate_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    def build_iban(account: Column) -> Column:
        remainder = F.aggregate(
            _split_chars(F.concat(account, country, F.lit("00"))),
            F.lit(0),
            accumulate_mod97,
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    return let(draw.like(F.substr(value, F.lit(5))), build_iban)


def _generate_number(value: Column, draw: RandomDraw) -> Column:
    """Generate a number whose first digit is 2 to 8, which is valid for both phone and social security numbers."""
    return F.concat(
        (2 + draw.number(F.lit(-1), 7)).cast("string"),
        draw.like(F.substr(value, F.lit(2))),
    )


def _generate_ipv4(value: Column, draw: RandomDraw) -> Column:
    """Generate an address with the same octet lengths, or an IPv6 documentation address once those are exhausted."""

    def generate_octet(original: Column, position: Column) -> Column:
        min_value, n_values = (
            F.lit(by_length)[F.length(original) - 1]
            for by_length in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + draw.number(position, n_values)).cast("string")

    ipv6_fallback = F.concat(
        F.lit("2001:db8:"),
        F.regexp_replace(F.substring(draw.seed, 1, 16), "(....)", ":$1"),
    )
    return F.when(draw.extra > 0, ipv6_fallback).otherwise(
        F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")
    )


def _generate_secret(value: Column, draw: RandomDraw) -> Column:
    """Generate a secret with the same issuer or format prefix. Hexadecimal secrets stay hexadecimal."""
    prefix_pattern = f"^(?:{_KEY_PREFIX}|{_KEY_BLOCK})"
    prefix = F.regexp_extract(value, prefix_pattern, 0)
    body = F.regexp_replace(value, prefix_pattern, "")
    is_hexadecimal = body.rlike(r"^[\p{XDigit}-]+$")
    return F.concat(
        prefix,
        F.when(is_hexadecimal, draw.like(body, _HEXADECIMAL)).otherwise(
            draw.like(body)
        ),
    )


def _split_chars(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _strip_separators(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^0-9A-Z]", "")


def _copy_separators(mention: Column, surrogate: Column) -> Column:
    """Insert the separators from ``mention`` between the characters of ``surrogate``."""
    separators = F.split(mention, "[0-9A-Z]")
    return F.array_join(
        F.zip_with(
            separators,
            _split_chars(surrogate),
            lambda sep, char: F.concat_ws("", sep, char),
        ),
        "",
    )


def _strip_dialling_prefix(phone: Column) -> Column:
    return F.regexp_replace(phone, _DIALLING_PREFIX, "")


def _render_phone(mention: Column, surrogate: Column) -> Column:
    return F.concat(
        F.regexp_extract(mention, _DIALLING_PREFIX, 0),
        _copy_separators(_strip_dialling_prefix(mention), surrogate),
    )


def _copy_case(mention: Column, surrogate: Column) -> Column:
    def match_case(original: Column, replacement: Column) -> Column:
        return F.when(original != F.lower(original), F.upper(replacement)).otherwise(
            replacement
        )

    return F.array_join(
        F.zip_with(_split_chars(mention), _split_chars(surrogate), match_case), ""
    )


# If several types match at the same position, the first one listed takes precedence.
IDENTIFIER_TYPES: Mapping[str, EntityType] = {
    "email": EntityType(
        r"(?:[\p{LC}\d][\p{LC}\d._%+-]{0,127}+|\p{Lo}(?<!\p{Lo}{2})[\p{Lo}\d._%+-]{0,127}+(?<!\d))"
        r"@(?:[\p{L}\d-]{1,63}+\.){1,8}(?:\p{LC}{2,24}|\p{Lo}{2,24})",
        _generate_email,
        F.lower,
        _copy_case,
    ),
    "iban": EntityType(
        r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2}(?: ?[A-Z\d]{3}\d){0,4}(?: ?\d{1,3})?(?![\p{LC}\d])",
        _generate_iban,
        _strip_separators,
        _copy_separators,
    ),
    "card": EntityType(
        r"(?=\d)(?<!\d\.)\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})(?!\d)",
        _generate_card_number,
        _strip_separators,
        _copy_separators,
        _is_card_number,
    ),
    "ssn": EntityType(
        r"\d{3}-\d{2}-\d{4}(?!\d)",
        _generate_number,
        _strip_separators,
        _copy_separators,
    ),
    "ipv4": EntityType(
        rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)", _generate_ipv4
    ),
    "ipv6": EntityType(
        rf"\p{{XDigit}}{{4}}:(?:(?:{_HEXTET}:){{6}}|(?:{_HEXTET}:){{0,5}}:(?:{_HEXTET}:){{0,5}}){_HEXTET}(?!\w)",
        lambda value, draw: draw.like(value, _HEXADECIMAL),
        F.lower,
        _copy_case,
    ),
    "phone": EntityType(
        r"(?=[+(\d])(?:(?:\+?1[\s.-]?)?(?:\(\d{3}\)\s?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}(?![.-]?\d)"
        r"|0\d(?:[ .]\d\d){4}(?!\d)|0\d{2,4}[ /]\d{3,4} ?\d{4}(?!\d))",
        _generate_number,
        lambda mention: _strip_separators(_strip_dialling_prefix(mention)),
        _render_phone,
    ),
    "secret": EntityType(
        rf"{_KEY_BLOCK}(?:{_BREAK}(?:[\w-]++: [^\n]*+|{_BASE64}{{16,}}+|{_BASE64}++(?={_BREAK}(?:=|-----))))++"
        rf"|{_KEY_PREFIX}[\w.-]{{15,}}\w"
        # To avoid matching ordinary prose, a labelled value must be quoted, assigned, long or contain a digit.
        rf"""|(?<=[=:"']|[=:] )(?<={_KEY_LABEL}["']? ?[=:] ?["']?)(?:(?<=[="'])|(?=\S{{0,24}}\d|\S{{24}}))"""
        r"""[!@#$%^*/+_-]{0,4}[\p{L}\d][^\s"',;<>&]{4,}[^\s"',;<>&.)]""",
        _generate_secret,
    ),
}

"""Replace PII with keyed, format-preserving pseudonyms, using only Spark SQL.

Each value is validated, encoded as mixed-radix symbols, passed through a Feistel network over
exactly that domain, and written back with its original punctuation. The network is a permutation,
so equal values get the same pseudonym in every document and distinct values never collide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    format_string,
    get,
    greatest,
    left,
    lit,
    overlay,
    pmod,
    printf,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    year,
    zip_with,
)

from tickertone.llm.expressions import to_column, let, replace_matches

ROUNDS = 10
FIRST_DAY = date(1900, 1, 1)
# The years 1900 to 2099 have 17 * 4297 days.
_DAY_RADICES = (17, 4297)
_MONTH = "January|February|March|April|May|June|July|August|September|October|November|December"
# Maps each date pattern to its year, month and day positions and a format string. The format takes
# those three fields, the month name, and then day and month (day first only if above 12). In
# slash-separated dates, the leading number is the day only if it cannot be a month.
_DATE_SPELLINGS = {
    r"\d{4}-\d{2}-\d{2}": ((0, 1, 2), "%1$d-%2$02d-%3$02d"),
    r"\d{4}/\d{2}/\d{2}": ((0, 1, 2), "%1$d/%2$02d/%3$02d"),
    r"(?:1[3-9]|[23]\d)/\d{2}/\d{4}": ((2, 1, 0), "%5$02d/%6$02d/%1$d"),
    r"(?:1[3-9]|[23]\d)/\d/\d{4}": ((2, 1, 0), "%5$d/%6$d/%1$d"),
    r"\d{2}/\d{2}/\d{4}": ((2, 0, 1), "%2$02d/%3$02d/%1$d"),
    r"\d\d?/\d\d?/\d{4}": ((2, 0, 1), "%2$d/%3$d/%1$d"),
    r"\d{2}\.\d{2}\.\d{4}": ((2, 1, 0), "%3$02d.%2$02d.%1$d"),
    rf"[1-9]\d? (?:{_MONTH}) \d{{4}}": ((2, 1, 0), "%3$d %4$s %1$d"),
    rf"(?:{_MONTH}) [1-9]\d?, \d{{4}}": ((2, 0, 1), "%4$s %3$d, %1$d"),
}
# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
# Calling codes with fixed-length national numbers, by that length.
_PHONE_LENGTHS = {8: "45 47 65", 9: "27 31 33 34 41 48 56 61", 10: "1 7 44 52 57 90 91"}
# First and last character of each range used to permute email addresses: digits, Latin,
# Greek, Cyrillic, Hebrew and Arabic letters, kana, Han characters and Hangul syllables.
_ALPHABETS = "09 AZ az ÀÖ Øß àö øÿ Āɏ ΑΡ ΣΩ άί αω ЀЏ АЯ ая ѐџ".split()
_ALPHABETS += ["\u05d0\u05ea", "\u0620\u064a", "ぁゖ", "ァヺ", "一龥", "가힣"]

# Takes symbols and their radices, and returns the permuted symbols.
Permute = Callable[[Column, Column], Column]


def feistel(
    symbols: Column, radices: Column, key: str, reverse: bool = False
) -> Column:
    """Apply a keyed permutation to an integer array whose n-th symbol is below the n-th radix.

    The halves are the even and the odd positions. Each round adds a keyed SHA-256 of one half to
    the other, modulo the radices; ``reverse`` subtracts it, running the rounds in reverse order.
    """

    def apply_rounds(radix: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            def shift_symbol(seed: Column, symbol: Column, i: Column) -> Column:
                digest = sha2(concat_ws(":", seed, i), 256)
                shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
                shifted = pmod(
                    symbol - shift if reverse else symbol + shift, radix[i]
                ).cast("int")
                return when(i % 2 == round_index % 2, shifted).otherwise(symbol)

            fixed_half = F.filter(state, lambda _, i: i % 2 != round_index % 2)
            seed = concat_ws(
                ":",
                lit(key),
                round_index,
                radix.cast("string"),
                fixed_half.cast("string"),
            )
            return let(
                seed,
                lambda seed: transform(state, lambda s, i: shift_symbol(seed, s, i)),
            )

        return aggregate(
            lit(sorted(range(ROUNDS), reverse=reverse)), symbols, apply_round
        )

    return let(radices, apply_rounds)


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _permute_digits(digits: Column, permute: Permute) -> Column:
    return permute(digits, array_repeat(lit(10), size(digits)))


def _luhn_digit(payload: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.reverse(payload)
    terms = transform(
        reversed_digits, lambda d, i: when(i % 2 == 0, doubled[d]).otherwise(d)
    )
    return pmod(-aggregate(terms, lit(0), lambda total, term: total + term), lit(10))


def _pseudonymise_card(value: Column, permute: Permute) -> Column:
    """Pseudonymise a card number, keeping the leading network digit and recomputing the Luhn digit."""

    def replace(digits: Column) -> Column:
        length = size(digits)
        account = _permute_digits(F.slice(digits, 2, length - 2), permute)
        new_digits = let(
            array_prepend(account, digits[0]), lambda p: array_append(p, _luhn_digit(p))
        )
        is_valid = _luhn_digit(F.slice(digits, 1, length - 1)) == digits[length - 1]
        return when(is_valid, replace_matches(value, r"\d", new_digits))

    return let(_extract_numbers(value), replace)


def _iban_check_digits(iban: Column) -> Column:
    """Compute an IBAN's two mod-97 check digits, ignoring the existing ones."""
    rearranged = concat(substr(iban, lit(5)), left(iban, lit(2)), lit("00"))
    symbols = regexp_extract_all(rearranged, lit(r"\w"), 0)
    digits = _extract_numbers(
        array_join(transform(symbols, lambda s: conv(s, 36, 10)), "")
    )
    remainder = aggregate(digits, lit(0), lambda acc, digit: (acc * 10 + digit) % 97)
    return format_string("%02d", 98 - remainder)


def _pseudonymise_iban(value: Column, permute: Permute) -> Column:
    """Pseudonymise an IBAN, keeping the country code and letters and recomputing the check digits."""
    account = substr(value, lit(5))
    permuted = replace_matches(
        account, r"\d", _permute_digits(_extract_numbers(account), permute)
    )
    new_iban = let(
        overlay(value, permuted, 5),
        lambda iban: overlay(iban, _iban_check_digits(iban), 3),
    )
    return when(_iban_check_digits(value) == substring(value, 3, 2), new_iban)


def _pseudonymise_ssn(value: Column, permute: Permute) -> Column:
    """Map an SSN to another valid one: no part is zero, and the area is not 666 or above 899."""

    def format_ssn(permuted: Column) -> Column:
        area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, permuted[1] + 1, permuted[2] + 1)

    def replace(parts: Column) -> Column:
        area = parts[0]
        symbols = array(area - 1 - (area > 666).cast("int"), parts[1] - 1, parts[2] - 1)
        is_valid = (array_min(parts) > 0) & (area != 666) & (area < 900)
        return when(is_valid, let(permute(symbols, lit([898, 99, 9999])), format_ssn))

    return let(_extract_numbers(value, r"\d+"), replace)


def _pseudonymise_phone(value: Column, permute: Permute) -> Column:
    """Permute the last ten digits, so a number gets the same pseudonym with or without +1.

    A calling code of one or two digits is always preserved.
    """
    calling_code = regexp_extract(value, r"^\+([17]|\d\d?)", 1)

    def replace(digits: Column) -> Column:
        length = size(digits)
        prefix_length = greatest(length - 10, F.length(calling_code))
        permuted = _permute_digits(F.slice(digits, prefix_length + 1, length), permute)
        new_digits = concat(F.slice(digits, 1, prefix_length), permuted)
        return when(length.between(9, 15), replace_matches(value, r"\d", new_digits))

    return let(_extract_numbers(value), replace)


def _pseudonymise_ipv4(value: Column, permute: Permute) -> Column:
    """Permute each octet within its range (0-9, 10-99 or 100-255) to preserve its width."""

    def replace(octets: Column) -> Column:
        lower_bounds = transform(
            octets, lambda n: when(n < 10, 0).when(n < 100, 10).otherwise(100)
        )
        radices = transform(
            octets, lambda n: when(n < 10, 10).when(n < 100, 90).otherwise(156)
        )
        permuted = permute(
            zip_with(octets, lower_bounds, lambda n, low: n - low), radices
        )
        new_octets = zip_with(permuted, lower_bounds, lambda n, low: n + low)
        return when(array_max(octets) < 256, replace_matches(value, r"\d+", new_octets))

    return let(_extract_numbers(value, r"\d+"), replace)


def _pseudonymise_date(value: Column, permute: Permute) -> Column:
    """Pseudonymise a date consistently across formats, such as 12/31/2024 and 31 December 2024."""
    epoch, (high, low), months = lit(FIRST_DAY), _DAY_RADICES, lit(_MONTH.split("|"))

    def select_by_format(choices: Sequence[Column]) -> Column:
        matches = (value.rlike(f"^{pattern}$") for pattern in _DATE_SPELLINGS)
        return coalesce(*map(when, matches, choices))

    def parse_part(part: Column) -> Column:
        return coalesce(part.try_cast("long"), array_position(months, part))

    def to_day_offset(parts: Column) -> Column:
        positions = select_by_format(
            [lit(list(positions)) for positions, _ in _DATE_SPELLINGS.values()]
        )
        iso = array_join(transform(positions, lambda i: parts[i].cast("string")), "-")
        return datediff(iso.try_cast("date"), epoch)

    def format_date(new_date: Column) -> Column:
        template = select_by_format(
            [lit(template) for _, template in _DATE_SPELLINGS.values()]
        )
        month, day = F.month(new_date), F.day(new_date)
        leading = when(day > 12, day).otherwise(month)
        fields = (
            year(new_date),
            month,
            day,
            months[month - 1],
            leading,
            month + day - leading,
        )
        return printf(template, *fields)

    def replace(day_offset: Column) -> Column:
        permuted = permute(
            array((day_offset / low).cast("int"), day_offset % low), lit([high, low])
        )
        new_date = date_add(
            epoch, let(permuted, lambda symbols: symbols[0] * low + symbols[1])
        )
        return when(day_offset.between(0, high * low - 1), let(new_date, format_date))

    parts = transform(regexp_extract_all(value, lit(r"\w+"), 0), parse_part)
    return let(let(parts, to_day_offset), replace)


def _pseudonymise_email(value: Column, permute: Permute) -> Column:
    """Permute the local part's letters and digits within their alphabets, keeping the domain.

    Returns null if the local part has no characters from ``_ALPHABETS``, as it cannot be changed.
    """
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    char_class = f"[{''.join(map('-'.join, _ALPHABETS))}]"
    ranges = lit(
        [[ord(first), ord(last) - ord(first) + 1] for first, last in _ALPHABETS]
    )

    def encode_character(character: Column) -> Column:
        code_point = F.ascii(character)
        alphabet = element_at(
            F.filter(ranges, lambda candidate: candidate[0] <= code_point), -1
        )
        return let(
            alphabet,
            lambda alphabet: array(code_point - alphabet[0], alphabet[0], alphabet[1]),
        )

    def replace(encoded: Column) -> Column:
        permuted = permute(
            transform(encoded, lambda c: c[0]), transform(encoded, lambda c: c[2])
        )
        new_chars = zip_with(
            permuted, encoded, lambda symbol, c: format_string("%c", symbol + c[1])
        )
        return when(
            size(encoded) > 0,
            concat_ws("@", replace_matches(local_part, char_class, new_chars), domain),
        )

    return let(
        transform(regexp_extract_all(local_part, lit(char_class), 0), encode_character),
        replace,
    )


def _pattern_by_length(
    prefixes_by_length: dict[int, str], template: str, given: int = 0
) -> str:
    """Build a regex alternation, filling ``template`` with the prefixes and length minus ``given``."""
    return "|".join(
        template % ("|".join(prefixes.split()), n - given)
        for n, prefixes in prefixes_by_length.items()
    )


# Maps each PII kind to its regex and the function that validates and replaces it. First match wins.
FORMATS = {
    "email": (
        r"[\p{L}\d_][\p{L}\d._%+-]{0,63}@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    "iban": (
        r"(?=[A-Z]{2}\d{2})(?:"
        + _pattern_by_length(_IBAN_LENGTHS, r"(?:%s)..(?: ?[A-Z\d]){%d}", given=4)
        + r"|....(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?))",
        _pseudonymise_iban,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
    "ssn": (r"\d{3}-\d{2}-\d{4}", _pseudonymise_ssn),
    "date": ("|".join(_DATE_SPELLINGS), _pseudonymise_date),
    "ipv4": (r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})", _pseudonymise_ipv4),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+(?:"
        + _pattern_by_length(_PHONE_LENGTHS, r"(?:%s)(?:[ -]?\d){%d}")
        + r"|\d(?:[ -]?\d){8,14})",
        _pseudonymise_phone,
    ),
}
# A match must not be part of a longer word or a decimal number. A date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![\p{L}\d_])(?<!\d\.(?=\d))"
_RIGHT_BOUNDARY = r"(?:(?=T\d\d:)|(?![\p{L}\d_]|\.\d))"


def pseudonymise(
    text: Column | str,
    key: str,
    kinds: Sequence[str] = tuple(FORMATS),
    reverse: bool = False,
) -> Column:
    """Return a struct of the pseudonymised ``text`` and the ``kinds`` of values replaced, in order.

    A match may start at any word or digit group. Every candidate is validated, and when valid
    candidates overlap, the leftmost is replaced. Invalid candidates, such as those with a wrong
    check digit or 31 February, are left unchanged. Null and empty texts are returned unchanged,
    with no kinds. Texts are processed in full regardless of length.

    A pseudonym keeps the original punctuation and length (except for unpadded dates), and passes
    the same validation. With ``reverse``, the same key restores the original text, except that a
    slash-separated date may come back padded or month first. If a card number directly follows
    four digits that could also start a card, either candidate may be treated as the card.

    Keys derived from ``key`` appear in the query plan, so treat plans and event logs as secrets.
    """
    if not key:
        raise ValueError("The key must not be empty.")
    if not kinds or set(kinds) - set(FORMATS):
        raise ValueError(f"Choose kinds from {', '.join(FORMATS)}.")
    text = to_column(text)
    value_pattern = "|".join(pattern for pattern, _ in FORMATS.values())
    # Consume only the first character of each candidate, so that matches can overlap.
    start_pattern = f"{_LEFT_BOUNDARY}(?=({value_pattern}){_RIGHT_BOUNDARY})."

    def pseudonymise_value(value: Column) -> Column:
        cases = []
        for kind in kinds:
            pattern, replace = FORMATS[kind]
            derived_key = hashlib.sha256(f"{kind}:{key}".encode()).hexdigest()
            pseudonym = replace(
                value, partial(feistel, key=derived_key, reverse=reverse)
            )
            replacement = struct(lit(kind).alias("kind"), pseudonym.alias("value"))
            cases.append(when(value.rlike(f"^(?:{pattern})$"), replacement))
        return coalesce(*cases)

    def rewrite(values: Column) -> Column:
        pseudonyms = transform(values, pseudonymise_value)
        rewritten = let(
            split(text, start_pattern),
            lambda segments: _reassemble_text(segments, values, pseudonyms),
        )
        return when(size(values) > 0, rewritten).otherwise(unchanged)

    unchanged = _result_struct(text, array().cast("array<string>"))
    rewritten = let(regexp_extract_all(text, lit(start_pattern), 1), rewrite)
    return when(text.rlike(r"[\d@]"), rewritten).otherwise(unchanged)


def _result_struct(text: Column, kinds: Column) -> Column:
    return struct(text.alias("text"), kinds.alias("kinds"))


def _reassemble_text(segments: Column, values: Column, pseudonyms: Column) -> Column:
    """Build the result struct from a text split at the first character of each candidate value."""

    def build_candidates(replacements: Column) -> Column:
        def build_candidate(value: Column, i: Column) -> Column:
            """Return the ``piece`` up to the next candidate and the length to replace (``takes``)."""
            piece = concat(left(value, lit(1)), segments[i + 1])
            # Major card networks start with 3 to 6, which rules out a year preceding a card number.
            is_unlikely_card = (replacements[i].kind == "card") & ~value.rlike("^[3-6]")
            overlaps_next = get(replacements, i + 1).value.isNotNull() & (
                F.length(piece) < F.length(value)
            )
            is_valid = replacements[i].value.isNotNull() & ~(
                is_unlikely_card & overlaps_next
            )
            match_length = when(is_valid, F.length(value)).otherwise(0)
            return struct(
                piece.alias("piece"),
                match_length.alias("takes"),
                replacements[i].alias("new"),
            )

        return transform(values, build_candidate)

    def render_candidate(candidate: Column, overlap: Column) -> Column:
        is_replaced = (overlap == 0) & (candidate.takes > 0)
        suffix = substr(
            candidate.piece, when(is_replaced, candidate.takes).otherwise(overlap) + 1
        )
        replacement = when(is_replaced, candidate.new)
        return _result_struct(
            concat_ws("", replacement.value, suffix), replacement.kind
        )

    def concat_parts(parts: Column) -> Column:
        return _result_struct(
            concat_ws("", segments[0], parts.text), array_compact(parts.kinds)
        )

    candidates = let(pseudonyms, build_candidates)
    return let(
        let(
            candidates,
            lambda items: zip_with(items, _overlap_lengths(items), render_candidate),
        ),
        concat_parts,
    )


def _overlap_lengths(candidates: Column) -> Column:
    """Return how far the previously replaced value extends past the start of each candidate."""

    def make_state(overlap: Column, overlaps: Column) -> Column:
        return struct(overlap.alias("taken"), overlaps.alias("noted"))

    def update_state(acc: Column, candidate: Column) -> Column:
        covered_length = when(acc.taken > 0, acc.taken).otherwise(candidate.takes)
        # Accumulate in a string: appending copies bytes, whereas an array would copy objects.
        overlaps = concat(acc.noted, acc.taken.cast("string"), lit(" "))
        return make_state(
            greatest(covered_length - F.length(candidate.piece), lit(0)), overlaps
        )

    overlaps = aggregate(candidates, make_state(lit(0), lit("")), update_state).noted
    return split(rtrim(overlaps), " ").cast("array<int>")

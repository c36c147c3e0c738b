"""Column expressions that detect identifiers by pattern: validated seeds and unverified candidates.

The patterns use possessive quantifiers and never start in the middle of a run. They match the same
text as their plain forms, but avoid stack overflows and quadratic time on very long runs.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from fieldmark.llm.spans import let, find_matches

EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"

# Matches a number written in digit groups, or a token containing a digit or an @.
CANDIDATE_PATTERN = (
    r"(?<![\w%+@.-])(?=[A-Za-z_%+.-]*+\(?[0-9@])"
    r"(?:[+(]?[0-9]++(?:[\x20()./-]{1,2}+[0-9]++){1,8}(?![\w@])|[\w%+@-]++(?:\.[\w%+@-]++)*+)"
)
MIN_CANDIDATE_CHARS = 6
MIN_CANDIDATE_DIGITS = 5


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_valid_ipv4(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (index_from_right % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return length(_extract_digits(value)).between(13, 19) & (
        aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    )


# Pattern and validator for each PII type, in reporting order.
SEED_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (EMAIL_PATTERN, lambda value: lit(True)),
    "ip": (IP_PATTERN, _is_valid_ipv4),
    "card": (CARD_PATTERN, _is_valid_card_number),
    "phone": (
        PHONE_PATTERN,
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}


def find_seed_matches(text: Column) -> Column:
    """Return validated matches tagged with their ``kind``, ordered by kind and then by start."""

    def match_rule(text_col: Column, kind: str) -> Column:
        pattern, validator = SEED_RULES[kind]
        valid = F.filter(
            find_matches(text_col, pattern), lambda match: validator(match["value"])
        )
        return transform(valid, lambda match: match.withField("kind", lit(kind)))

    return let(
        _prefilter_text(text),
        lambda col: concat(*(match_rule(col, kind) for kind in SEED_RULES)),
    )


def find_candidate_matches(text: Column) -> Column:
    """Return matches that look like personal identifiers, with ``kind`` set to null."""

    def is_candidate(match: Column) -> Column:
        value = match["value"]
        is_id_like = (
            length(_extract_digits(value)) >= MIN_CANDIDATE_DIGITS
        ) | value.rlike(r"@\w")
        return (length(value) >= MIN_CANDIDATE_CHARS) & is_id_like

    candidates = let(
        _prefilter_text(text),
        lambda col: F.filter(find_matches(col, CANDIDATE_PATTERN), is_candidate),
    )
    return transform(
        candidates, lambda match: match.withField("kind", lit(None).cast("string"))
    )


def _prefilter_text(text: Column) -> Column:
    """Return the text, or an empty string if it is null or a quick scan rules out any match."""
    return when(text.rlike("[0-9@]"), text).otherwise("")

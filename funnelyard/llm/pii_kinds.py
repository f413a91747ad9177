"""PII type definitions and the labelers (labeling functions) that vote on candidate spans.

A candidate has a type (`kind`), the `match` itself, and the context `before` and `after` it. A labeler returns 1 for
PII, -1 for not PII, or 0 to abstain. Patterns avoid backtracking and recursion so that no input can stall a task or
cause a stack overflow.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    when,
)

# Gazetteers: common given names and surnames, capitalized non-name words, street suffixes, TLDs and API key prefixes.
GIVEN_NAMES = """Ahmed Ali Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima Hans James Jane Jean Jennifer John Jose Joseph Juan Julia Klaus Laura Linda Luis Maria
    Marie Mary Michael Mohammed Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Susan Thomas Wei
    William"""
SURNAMES = """Anderson Bernard Brown Chen Davis Doe Dubois Fernandez Fischer Garcia Gonzalez Johnson Jones Khan Kim
    Kumar Lee Lopez Martin Martinez Meyer Miller Moreau Nguyen Patel Rodriguez Schmidt Schneider Singh Smith Taylor
    Wang Weber Williams Wilson"""
COMMON_WORDS = """And Apache Avenue City Company County General License New Public Rights Road School Software States
    Street The This United University Version"""
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
TOP_LEVEL_DOMAINS = "biz ca co com de edu es eu fr gov info io it net nl org uk us"
KEY_PREFIXES = "AIza AKIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
# Context words indicating that the following number or code is not a personal identifier.
NEGATIVE_CUES = "build checksum commit digest doi hash invoice isbn md5 order release section serial sha1 sha256 version"

OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
PHONE_CUES = "call cell fax mobile phone tel telephone"


def regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_valid_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(regexp_extract_all(reverse(match), lit("[0-9]"), 0), luhn_term)
    return length(_extract_digits(match)).between(13, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


class PiiType(NamedTuple):
    """Detection rules for one PII type.

    `pattern` matches candidates, and only runs on texts that pass the prefilter named by `has`: `digit`, `at_sign` or
    `anything`. `check` validates a match's format, `listed` is a gazetteer regex to search for in the match, and
    `cues` are context words that typically precede it. If `certain` is set, well-formed matches count as PII
    regardless of the labeler votes.
    """

    pattern: str
    has: str
    cues: str
    check: Callable[[Column], Column] | None = None
    listed: str | None = None
    certain: bool = False


PII_TYPES = {
    "email": PiiType(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        has="at_sign",
        cues="contact email mail write",
        check=lambda match: lit(True),
        listed=rf"(?i)\.{regex_alternation(TOP_LEVEL_DOMAINS)}$",
        certain=True,
    ),
    "ip": PiiType(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        has="digit",
        cues="address client host ip login server",
        check=lambda match: match.rlike(
            rf"^{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}$"
        ),
        certain=True,
    ),
    "card": PiiType(
        r"[0-9](?:[ -]?[0-9]){12,}+",
        has="digit",
        cues="amex card credit debit mastercard visa",
        check=_is_valid_card_number,
        certain=True,
    ),
    "phone": PiiType(
        r"\+[0-9][ ().0-9-]+[0-9]",
        has="digit",
        cues=PHONE_CUES,
        check=lambda match: length(_extract_digits(match)).between(9, 15),
        certain=True,
    ),
    "local_phone": PiiType(
        r"(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        has="digit",
        cues=PHONE_CUES,
        check=lambda match: _extract_digits(match).rlike("^[2-9]..[2-9]"),
    ),
    "national_id": PiiType(
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        has="digit",
        cues="security social ssn taxpayer",
        check=lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    "secret": PiiType(
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        has="digit",
        cues="apikey auth bearer key passwd password secret token",
        listed=f"^{regex_alternation(KEY_PREFIXES)}",
    ),
    "address": PiiType(
        r"(?<![\w.])[0-9]{1,5}(?: [A-Z][a-z]++){2,4}",
        has="digit",
        cues="address deliver lives living resides ship",
        listed=rf" {regex_alternation(STREET_WORDS)}\b",
    ),
    "name": PiiType(
        r"[A-Z](?<!\p{L}.)\p{Ll}++ [A-Z]\p{Ll}++(?! [A-Z]\p{Ll})",
        has="anything",
        cues="dear dr miss mr mrs ms name named patient prof regards signed sincerely",
        listed=f"^{regex_alternation(GIVEN_NAMES)} | {regex_alternation(SURNAMES)}$",
    ),
}


def lookup_by_pii_type(values: Mapping[str, Column]) -> Column:
    """Return the entry in `values` for the candidate's PII type, or null if there is none."""
    return coalesce(
        *(when(col("kind") == name, value) for name, value in values.items())
    )


def build_labeler_votes() -> dict[str, Column]:
    """Build the vote expressions for three regex, two gazetteer and two context labelers."""
    match = col("match")
    before = col("before")
    after = col("after")
    is_name_or_address = col("kind").isin("name", "address")

    def to_vote(condition: Column) -> Column:
        return coalesce(2 * condition.cast("int") - 1, lit(0))

    def vote_against(condition: Column) -> Column:
        return -condition.cast("int")

    def is_preceded_by(words: str) -> Column:
        return before.rlike(
            rf"(?i)(?<!\p{{L}}){regex_alternation(words)}(?:\W+(?:at|is|me|no|number|on|to|us))*\W*\z"
        )

    in_gazetteer = lookup_by_pii_type(
        {
            name: match.rlike(pii_type.listed)
            for name, pii_type in PII_TYPES.items()
            if pii_type.listed
        }
    )
    has_cue = lookup_by_pii_type(
        {name: is_preceded_by(pii_type.cues) for name, pii_type in PII_TYPES.items()}
    )
    return {
        "well_formed": to_vote(
            lookup_by_pii_type(
                {
                    name: pii_type.check(match)
                    for name, pii_type in PII_TYPES.items()
                    if pii_type.check
                }
            )
        ),
        "inside_a_word": vote_against(
            before.rlike(r"[0-9A-Za-z]\z") | after.rlike("^[0-9A-Za-z]")
        ),
        "filler": vote_against(
            match.rlike(r"(?i)^(\p{L}++) \1$|(\w)\2{7}|12345678|abcdefgh")
        ),
        # Gazetteers are incomplete, so abstain on an unlisted name or address that is preceded by a cue word.
        "listed": to_vote(
            when(in_gazetteer | (is_name_or_address & ~has_cue), in_gazetteer)
        ),
        "common_word": vote_against(
            (col("kind") == "name")
            & match.rlike(rf"\b{regex_alternation(COMMON_WORDS)}\b")
        ),
        "cue": has_cue.cast("int"),
        "counter_cue": vote_against(is_preceded_by(NEGATIVE_CUES)),
    }

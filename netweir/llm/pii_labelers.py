"""Patterns that match PII candidates, and the labelers that vote on each candidate.

A vote is 1 for PII, -1 for not PII and 0 to abstain. The patterns use possessive quantifiers and only start
where a match can begin, so they run in linear time without stack overflow on runs of a million digits or letters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    conv,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

LABELERS = ("shape", "checksum", "gazetteer", "cue", "boundary", "neighbours")
TRAIT_PATTERNS = {
    "digit": "[0-9]",
    "lower": r"\p{Ll}",
    "upper": r"\p{Lu}",
    "spaced": " ",
    "long": "^.{16}",
}
CONTEXT_CHARS = 40

# Gazetteers: honorifics, common names, top-level domains and well-known API key prefixes.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Sr Sra Señor Señora"
GIVEN_NAMES = """
    Alice Anna Barbara Carlos Carmen Charles Daniel David Elizabeth Emma François Hans James Jane Jean Jennifer
    John José Joseph Juan Julia Klaus Laura Linda Maria Marie Mary Michael Patricia Paul Peter Pierre Richard
    Robert Sarah Sophie Stefan Susan Thomas Ursula William"""
SURNAMES = """
    Bernard Brown Davis Doe Dubois Dupont Fernández Fischer García González Johnson Jones López Martin Martínez
    Meyer Miller Müller Rodríguez Schmidt Schneider Smith Taylor Weber Williams Wilson"""
DOMAINS = "com de edu es eu fr gov info io net org uk"
KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ ghs_ glpat- sk- sk_live_ xoxb- xoxp-"
# Keywords indicating that the number or code that follows is usually not PII.
NON_PII_CUES = "build checksum commit doi invoice isbn md5 order release section serial sha1 sha256 sku version"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$))++$")


def _is_card_number(match: Column) -> Column:
    def to_luhn_term(digit: Column, idx: Column) -> Column:
        return (
            when(idx % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(match)), ""), to_luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(match)).between(14, 19), passes_luhn).otherwise(
        False
    )


def _is_phone_length(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


def _has_iban_checksum(match: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


@dataclass(frozen=True)
class CandidateMatcher:
    """A regex `pattern` and labeling rules for one `kind` of PII, applied to texts that match `trigger`.

    Matches from a `base` matcher count as PII whenever they pass the `checksum`. All other matches are only
    candidates. `shape` is the typical format, `known` and `dummy` are positive and negative gazetteer
    patterns, and `cues` are context keywords that often precede this kind of PII.
    """

    kind: str
    trigger: str
    pattern: str
    shape: str
    known: str | None = None
    dummy: str | None = None
    cues: str = ""
    checksum: Callable[[Column], Column] | None = None
    base: bool = False

    def votes(self, match: Column, before: Column, after: Column) -> Column:
        """Return the votes on a match in `LABELERS` order, given the context before and after it."""

        def vote(positive: Column | None, negative: Column | None = None) -> Column:
            label = lit(0) if positive is None else positive.cast("int")
            return label if negative is None else when(negative, -1).otherwise(label)

        def is_preceded_by(keywords: str) -> Column:
            return before.rlike(
                rf"(?iu)(?<!\p{{L}}){_regex_alternation(keywords)}\W{{0,5}}(?:\w{{1,6}}\W{{1,4}}){{0,2}}\z"
            )

        return array(
            vote(match.rlike(rf"^(?:{self.shape})\z")),
            when(self.checksum(match), 1).otherwise(-1) if self.checksum else lit(0),
            vote(
                self.known and match.rlike(self.known),
                self.dummy and match.rlike(self.dummy),
            ),
            vote(
                is_preceded_by(self.cues),
                before.rlike(rf"(?i)\b{_regex_alternation(NON_PII_CUES)}\W{{1,4}}\z"),
            ),
            vote(
                None,
                before.rlike(r"[\p{L}0-9/_]\z")
                | after.rlike(r"^(?:[\p{L}0-9/_]|[.-][0-9])"),
            ),
            vote(concat_ws(" ", before, after).rlike(r"\w@\w|\+[0-9]{1,3}[ (]")),
        )


_MAIL_CUES = "contact correo courriel e-mail email mail write"
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"
_SECRET_CUES = (
    "apikey bearer contraseña key passe passwd password passwort pwd secret token"
)
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_AT = r" ?[\[({](?:at|AT)[\])}] ?"
_DOT = r"(?:\.| ?[\[({](?:dot|DOT)[\])}] ?)"
_NAME_PATTERN = r"\p{Lu}\p{Ll}++"

# Matcher order breaks ties between spans with the same start offset.
CANDIDATE_MATCHERS = (
    CandidateMatcher(
        "email",
        trigger="@",
        pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        shape=r"[A-Za-z0-9][^@]{0,63}@.{1,250}\.[A-Za-z]{2,24}",
        known=rf"(?i)\.{_regex_alternation(DOMAINS)}$",
        dummy="(?i)^(?:no-?reply|postmaster|webmaster)@",
        cues=_MAIL_CUES,
        base=True,
    ),
    CandidateMatcher(
        "ip",
        trigger="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        shape=r"[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}",
        dummy=r"^(?:0|127|255)\.",
        cues="address client from host ip server",
        checksum=_has_valid_octets,
        base=True,
    ),
    CandidateMatcher(
        "card",
        trigger="[0-9]",
        pattern="[0-9](?:[ -]?[0-9])++",
        shape="[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3}",
        known="^(?:3[47]|4|5[1-5]|6011|65).{12}",
        cues="amex card carte karte mastercard tarjeta visa",
        checksum=_is_card_number,
        base=True,
    ),
    CandidateMatcher(
        "phone",
        trigger="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        shape=r"\+[0-9]{1,3} ?(?:\([0-9]{1,4}\) ?)?[0-9]{1,12}(?:[ .-][0-9]{2,8}){0,4}",
        known=r"^\+(?:1|33|34|41|43|44|49|52)",
        cues=_PHONE_CUES,
        checksum=_is_phone_length,
        base=True,
    ),
    CandidateMatcher(
        "email",
        trigger=r"[\[({]",
        pattern=rf"(?<!{_EMAIL_LOCAL_CHARS}){_EMAIL_LOCAL_CHARS}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        shape=r"[A-Za-z0-9].{4,250}[^A-Za-z0-9][A-Za-z]{2,24}",
        known=rf"(?i)\b{_regex_alternation(DOMAINS)}$",
        cues=_MAIL_CUES,
    ),
    CandidateMatcher(
        "phone",
        trigger="[0-9]",
        pattern=r"(?<![0-9])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}+(?:[ .-][0-9]{2,8}+)*+",
        shape=r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4}",
        known=r"^\(?0[1-9].{9,12}$|^\(?[2-9][0-8][0-9]\D{1,2}[2-9][0-9]{2}\D[0-9]{4}$",
        dummy=r"^.{0,9}$|^(?:19|20)[0-9]{2}-|^[0-9]{2}[./-][0-9]{2}[./-](?:19|20)",
        cues=_PHONE_CUES,
    ),
    CandidateMatcher(
        "ssn",
        trigger="[0-9]",
        pattern="(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        shape="[0-8].*",
        cues="security ssn",
        checksum=lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    CandidateMatcher(
        "iban",
        trigger="[0-9]",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        shape=".{15,42}",
        cues="account compte cuenta iban konto",
        checksum=_has_iban_checksum,
    ),
    CandidateMatcher(
        "secret",
        trigger="[0-9=:]|[A-Z]{20}",
        pattern=r"""(?<=[=:] ?["']?)[^\s"'/][^\s"',;]{5,}+|(?<![\w-])(?=[A-Za-z_-]*+[0-9]|[A-Z]{20})[\w-]{20,}+""",
        shape=r"(?=.*[0-9])(?=.*[A-Za-z]).{8,}|[A-Z]{20}",
        known=rf"^{_regex_alternation(KEY_PREFIXES)}|^[0-9a-f]{{16,}}$(?<!^.{{32}}|^.{{40}}|^.{{64}})",
        dummy=r"(?i)example|changeme|xxxx|\*\*\*\*|^[$<{%]",
        cues=_SECRET_CUES,
    ),
    CandidateMatcher(
        "name",
        trigger=" ",
        pattern=rf"(?=[A-Z])(?<!\p{{L}})(?:{_regex_alternation(TITLES)}\.? {_NAME_PATTERN}(?: {_NAME_PATTERN})?|{_regex_alternation(GIVEN_NAMES)} {_NAME_PATTERN})",
        shape=rf"{_regex_alternation(TITLES)}\b.*|.* {_regex_alternation(SURNAMES)}",
        known=rf"^{_regex_alternation(TITLES)}\.|\b{_regex_alternation(f'{GIVEN_NAMES} {SURNAMES}')}\b",
        cues="author contact dear name nom nombre regards signed sincerely",
    ),
)

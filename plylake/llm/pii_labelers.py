"""PII patterns and the weak labelers that vote on candidate spans.

Patterns are Java regular expressions. Possessive quantifiers and lookbehinds keep matching time
linear and stack depth constant, even on very long runs of letters or digits.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_IPV4_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NAME_WORD = r"\p{Lu}\p{Ll}{1,24}+"

# Word lists for the gazetteer labelers.
GIVEN_NAMES = """
    Ahmed Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David
    Elena Elizabeth Emily Emma Fatima Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer
    Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Louis Lucía Luis Manuel Maria
    María Marie Mark Martin Mary Michael Michel Mohammed Monika Nathalie Nicolas Olivia Patricia
    Paul Peter Philippe Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Wei
    William
""".split()
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Chen Davis Doe Dubois Durand Fernández Fischer Garcia García
    González Hoffmann Jackson Johnson Jones Khan Kim Laurent Lee Leroy López Martin Martínez Meyer
    Miller Moore Moreau Müller Nguyen Patel Pérez Petit Rodríguez Sánchez Schmidt Schneider Schulz
    Singh Smith Taylor Thompson Wagner Wang Weber White Williams Wilson
""".split()
INSTITUTION_WORDS = """
    Airport Avenue Bank Church City College Commons Company Corporation Foundation Hospital Hotel
    Inc Institute License Ltd Museum Park Public Road School Software Square States Street
    University
""".split()
PLACE_WORDS = "Cape Fort Lake Las Los Mount New Port Saint San Sankt Santa São".split()
HONORIFICS = "Dear Dr Frau Herr Madame Monsieur Mr Mrs Ms Prof Señor Señora".split()
STREET_TYPES = """
    Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way
""".split()
EMAIL_TLDS = "at au ca ch com de edu es eu fr gov info io it net nl org uk us".split()
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
ACCESS_KEY_PREFIXES = [
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
]


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


# Candidate patterns by kind. Base kinds are reported if and only if they pass `is_valid_base_span`.
BASE_PII_PATTERNS = {
    "email": rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Patterns for learned kinds are deliberately permissive; the classifier filters out false positives.
LEARNED_PII_PATTERNS = {
    "local_phone": (
        r"(?<![\w+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b"
    ),
    "national_id": r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}\b",
    "iban": r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "birth_date": r"[0-9](?<![\w./-].)[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{2,4}\b(?![./-][0-9])",
    "address": rf"[0-9](?<![\w.-].)[0-9]{{0,4}}(?: {_NAME_WORD}){{1,3}} {_regex_alternation(STREET_TYPES)}\b",
    "access_key": rf"{_regex_alternation(ACCESS_KEY_PREFIXES)}[A-Za-z0-9_-]{{16,}}+",
    "password": r"""(?<=[=:]|[=:][ "']|[=:] ["'])[A-Za-z0-9_!$%&*+#@-]{8,}+""",
    "name": (
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}{{1,24}}+(?= \p{{Lu}})(?<!{_regex_alternation(HONORIFICS)})"
        rf"(?: \p{{Lu}}\.)?(?: {_NAME_WORD}){{1,3}}(?!\p{{L}})"
    ),
}
PII_PATTERNS = BASE_PII_PATTERNS | LEARNED_PII_PATTERNS

# A kind's regex runs only if the text contains one of its substrings. Unlisted kinds require a digit.
PREFILTER_SUBSTRINGS = {
    "email": ["@"],
    "phone": ["+"],
    "access_key": ACCESS_KEY_PREFIXES,
    "password": ["=", ":"],
    "name": [" "],
}

_STRICT_FORMAT_PATTERNS = {
    "local_phone": r"^\(?[2-9][0-9]{2}\D+[2-9]",
    "national_id": r"^(?!000|666|9)...-(?!00)..-(?!0000)",
    "password": r"^(?=.*?[0-9])(?=.*?[A-Za-z])",
    "access_key": r"^.{20,120}$",
}
_KNOWN_MARKERS = {
    "email": rf"(?i)\.{_regex_alternation(EMAIL_TLDS)}$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(?:1|7|3[0-469]|4[013-9]|5[1-8]|6[1-6]|8[1246]|9[0-5])",
    "iban": f"^{_regex_alternation(IBAN_COUNTRIES)}",
    "address": f" {_regex_alternation(STREET_TYPES)}$",
    "access_key": f"^{_regex_alternation(ACCESS_KEY_PREFIXES)}",
}
_CONTEXT_CUES = {
    "email": "e-?mail|mailto|contact|write to|courriel|correo",
    "ip": "ip|host|server|client|address",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "local_phone": "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|tax id",
    "iban": "iban|account|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|née?|nacid[oa]",
    "address": "address|lives|living|resides|ship to|deliver to",
    "access_key": "key|token|secret|credentials?",
    "password": "password|passwd|pwd|secret|token|(?:api|access)[_ -]?key|passwort|contraseña",
    "name": "mrs?|ms|dr|prof|dear|name|signed|regards|herr|frau|madame|monsieur|señora?",
}
_NEGATIVE_CUES = (
    "version|release[d]?|build|isbn|order|invoice|serial|sku|part|updated|published"
)
_PROXIMITY_PATTERN = r"(?!\p{L})[^\n]{0,16}\z"


def _matches_kind_pattern(
    span: Column, field: str, patterns: Mapping[str, str]
) -> Column:
    """Return whether a field matches the pattern for the span's kind, or null if it has none."""
    matches = F.lit(None).cast("boolean")
    for kind, pattern in patterns.items():
        matches = F.when(span["kind"] == kind, span[field].rlike(pattern)).otherwise(
            matches
        )
    return matches


def _vote(in_favour: Column | bool = False, against: Column | bool = False) -> Column:
    return F.when(F.lit(in_favour), 1).when(F.lit(against), -1).otherwise(0)


def _bool_to_vote(condition: Column) -> Column:
    return F.coalesce(2 * condition.cast("int") - 1, F.lit(0))


def is_valid_base_span(span: Column) -> Column:
    """Return whether a candidate of a base kind is valid, or null for other kinds."""
    kind = span["kind"]
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    passes_luhn = F.call_function("luhn_check", digits)
    return (
        F.when(kind == "email", True)
        .when(
            kind == "ip",
            span["value"].rlike(
                rf"^{_IPV4_OCTET}\.{_IPV4_OCTET}\.{_IPV4_OCTET}\.{_IPV4_OCTET}$"
            ),
        )
        .when(kind == "card", F.length(digits).between(12, 19) & passes_luhn)
        .when(kind == "phone", F.length(digits).between(9, 15))
    )


def _is_valid_iban(value: Column) -> Column:
    """Validate the ISO 7064 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, a valid IBAN is
    1 mod 97.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(value, "^(.{4})(.*)$", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit(r"(\w)")), F.lit(0), update_remainder
        )
        == 1
    )


def _vote_strict_format(span: Column) -> Column:
    iban_valid = F.when(span["kind"] == "iban", _is_valid_iban(span["value"]))
    return _bool_to_vote(
        F.coalesce(
            is_valid_base_span(span),
            iban_valid,
            _matches_kind_pattern(span, "value", _STRICT_FORMAT_PATTERNS),
        )
    )


def _vote_placeholder(span: Column) -> Column:
    pattern = (
        r"^\W*(\w)(?:\W|\1)*+$|^(\p{L}+) \2\b|(?i:^x{4}|^changeme|^your_|^noreply@)"
    )
    return _vote(against=span["value"].rlike(pattern))


def _name_contains(span: Column, words: list[str]) -> Column:
    return _matches_kind_pattern(
        span, "value", {"name": f"(?:^| ){_regex_alternation(words)}(?: |$)"}
    )


def _vote_listed_name(span: Column, words: list[str]) -> Column:
    """Vote for listed names, but abstain if a place word is present: places are named after people."""
    return _vote(_name_contains(span, words) & ~_name_contains(span, PLACE_WORDS))


def _vote_context_cue(span: Column) -> Column:
    """Vote for spans shortly after a cue word, and against birth dates and passwords without one."""
    cue_patterns = {
        kind: rf"(?iu)(?<!\p{{L}})(?:{words}){_PROXIMITY_PATTERN}"
        for kind, words in _CONTEXT_CUES.items()
    }
    needs_cue = span["kind"].isin("birth_date", "password")
    return _vote(_matches_kind_pattern(span, "before", cue_patterns), against=needs_cue)


def _vote_negative_cue(span: Column) -> Column:
    return _vote(
        against=span["before"].rlike(
            rf"(?i)(?<!\p{{L}})(?:{_NEGATIVE_CUES}){_PROXIMITY_PATTERN}"
        )
    )


# Each labeler takes a span struct (kind, value, and the text before and after it) and returns 1 for
# PII, -1 for not PII, or 0 to abstain.
LABELERS: dict[str, Callable[[Column], Column]] = {
    "regex_strict_form": _vote_strict_format,
    "regex_placeholder": _vote_placeholder,
    "gazetteer_marker": lambda span: _vote(
        _matches_kind_pattern(span, "value", _KNOWN_MARKERS)
    ),
    "gazetteer_given_name": lambda span: _vote_listed_name(span, GIVEN_NAMES),
    "gazetteer_family_name": lambda span: _vote_listed_name(span, FAMILY_NAMES),
    "gazetteer_institution": lambda span: _vote(
        against=_name_contains(span, INSTITUTION_WORDS)
    ),
    "gazetteer_place": lambda span: _vote(against=_name_contains(span, PLACE_WORDS)),
    "context_cue": _vote_context_cue,
    "context_counter_cue": _vote_negative_cue,
    "context_continues": lambda span: _vote(
        against=span["after"].rlike(r"^(?:\w|[./-][0-9]|\()")
    ),
}

"""Generates candidate PII spans and extracts format and context features for each.

All logic is SQL over a single text. Positions are zero-based code point offsets with exclusive
ends. Patterns are possessive and match only from the start of a run, so long runs take linear time.
"""

from dataclasses import dataclass

from vitrine.functions.text import sql_text
from vitrine.llm.array_sql import let, prefix_scan

KINDS = ("email", "ip", "card", "phone")

# Context keywords that precede each kind of PII, and those that precede non-PII numbers.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "server", "client", "address", "adresse"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "carte",
        "karte",
        "kreditkarte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "call",
        "tel",
        "fax",
        "mobile",
        "cell",
        "téléphone",
        "telefon",
        "teléfono",
    ),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "tracking",
    "ref",
    "sku",
    "total",
)

_CONTEXT_CHARS = 32


def _rlike_sql(value: str, pattern: str) -> str:
    return f"{value} RLIKE {sql_text(pattern)}"


def _follows_cue_sql(cues: tuple[str, ...]) -> str:
    return _rlike_sql("c.before", rf"(?iU)\b(?:{'|'.join(cues)})\b[^0-9@\n]{{0,14}}\z")


_LUHN_DIGIT_TRANSFORM = "(digit, place) -> if(place % 2 = 0, int(digit), 2 * int(digit) - if(digit > '4', 9, 0))"
_LUHN_SUM = f"aggregate(transform(split(reverse(c.digits), ''), {_LUHN_DIGIT_TRANSFORM}), 0, (a, b) -> a + b)"
_PASSES_LUHN = f"if(length(c.digits) BETWEEN 13 AND 19, {_LUHN_SUM} % 10 = 0, false)"
_HAS_VALID_OCTETS = "NOT " + _rlike_sql(
    "c.value", "25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}|[1-9][0-9]{3}"
)


@dataclass(frozen=True)
class CandidatePattern:
    """A regex for candidates. Matches that satisfy the SQL predicate `certain` are always kept."""

    kind: str
    pattern: str
    certain: str = "false"


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_ANY_LOCAL = r"(?<![\pL\pN._%+-])[\pL\pN._%+-]++"
_ANY_LABEL = r"[\pL\pN-]++"
_SPELT_AT = r" ?[\[({](?i:at)[\])}] ?"
_SPELT_DOT = r" ?[\[({](?i:dot)[\])}] ?"

CANDIDATE_PATTERNS = (
    # Standard formats, each with its validation predicate.
    CandidatePattern(
        "email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++", "true"
    ),
    CandidatePattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _HAS_VALID_OCTETS),
    CandidatePattern(
        "card", r"[0-9](?:[ -]?[0-9])++", f"length(c.digits) >= 16 AND {_PASSES_LUHN}"
    ),
    CandidatePattern(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "length(c.digits) BETWEEN 8 AND 15"
    ),
    # Alternative formats, and numbers that the greedy patterns above merge with an adjacent one.
    CandidatePattern(
        "email",
        rf"{_ANY_LOCAL}(?:@|{_SPELT_AT}){_ANY_LABEL}(?:(?:\.|{_SPELT_DOT}){_ANY_LABEL})*+",
    ),
    CandidatePattern(
        "ip", r"(?<![0-9])[0-9]{1,3}+(?:(?:\.|\[\.\])[0-9]{1,3}+){3}(?![0-9])"
    ),
    CandidatePattern(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?!\w)"
    ),
    CandidatePattern("card", r"(?<![0-9])[0-9]{13,19}+(?![0-9])"),
    CandidatePattern(
        "card",
        r"(?<![0-9-])[0-9]{4}([ .-])(?:[0-9]{6}\1[0-9]{4,5}|[0-9]{4}(?:\1[0-9]{4}){2})\b",
    ),
    CandidatePattern("phone", r"(?<![0-9])[+(]?[0-9][ ()./0-9-]{5,18}[0-9](?![0-9])"),
    CandidatePattern(
        "phone",
        r"(?:\+[0-9]{1,3}[ .-]?|(?<![0-9]))"
        r"(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}\b",
    ),
    CandidatePattern(
        "phone", r"(?:\+[0-9]{2} |(?<![0-9])0)[0-9](?:[ .-][0-9]{2}){4}\b"
    ),
)

# Every candidate pattern requires at least one of these characters.
_PREFILTER_PATTERN = r"[0-9@:\[({]"

FEATURES = {
    **{f"is_{kind}": f"c.kind = '{kind}'" for kind in KINDS},
    **{
        f"{n}_digits_or_more": f"length(c.digits) >= {n}"
        for n in (7, 8, 10, 12, 13, 14, 16, 17)
    },
    "passes_luhn": _PASSES_LUHN,
    "octets_fit": _HAS_VALID_OCTETS,
    "starts_with_plus": "startswith(c.value, '+')",
    "has_trunk_zero": "startswith(c.digits, '0')",
    "has_issuer_prefix": _rlike_sql("c.value", "^(?:4|5[1-5]|2[2-7]|3[04678]|6[025])"),
    "is_only_digits": "c.value = c.digits",
    "has_area_code": _rlike_sql("c.value", r"^(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\)"),
    "has_phone_groups": _rlike_sql(
        "c.value", r"(?:[ .)-][0-9]{3,4}[ .-][0-9]{4}|(?:[ .-]\d\d){4})\z"
    ),
    "has_card_groups": _rlike_sql(
        "c.value", r"^[0-9]{4}([ .-])[0-9]{4,6}(?:\1[0-9]{4,5}){1,2}\z"
    ),
    "has_date": _rlike_sql(
        "c.value", r"\b(?:(?:19|20)\d\d([./-])\d\d\1|\d\d([./-])\d\d\2(?:19|20)\d\d)"
    ),
    "has_years": _rlike_sql("c.value", r"\b(?:19|20)\d\d[ -](?:19|20)\d\d\b"),
    "has_dot": "contains(c.value, '.')",
    "has_space": "contains(c.value, ' ')",
    "has_long_hex_groups": _rlike_sql("c.value", r"^\p{XDigit}{4}:.*:"),
    "ends_with_domain": _rlike_sql("c.value", rf"(?:\.|{_SPELT_DOT})\pL{{2,}}+\z"),
    "touches_word_before": _rlike_sql("c.before", r"[\pL\pN_]\z"),
    "touches_word_after": _rlike_sql("c.after", r"^[\pL\pN_]"),
    "continues_before": _rlike_sql("c.before", r"(?:[+(]|\p{Alnum}[./:-]|\) ?)\z"),
    "continues_after": _rlike_sql("c.after", r"^[.,/:-]\p{Alnum}"),
    "number_before": _rlike_sql("c.before", r"[0-9] \z"),
    "number_after": _rlike_sql("c.after", "^ [0-9]"),
    "is_amount": _rlike_sql("right(c.before, 2) || left(c.after, 2)", r"[\p{Sc}%]"),
    "follows_its_cue": " OR ".join(
        f"c.kind = '{k}' AND {_follows_cue_sql(CUES[k])}" for k in KINDS
    ),
    "follows_other_cue": _follows_cue_sql(NON_PII_CUES),
}


def candidates_sql(text: str) -> str:
    """Build SQL for the candidates in `text`: `kind`, `start`, `end`, `is_certain`, `features`."""
    matches = " || ".join(
        _match_spans_sql(text, i) for i in range(len(CANDIDATE_PATTERNS))
    )
    checks = " ".join(
        f"WHEN {i} THEN {p.certain}" for i, p in enumerate(CANDIDATE_PATTERNS)
    )
    candidate = f"""struct(
        c.kind AS kind, c.start AS start, c.start + length(c.value) AS end,
        CASE c.generator {checks} END AS is_certain,
        array({", ".join(FEATURES.values())}) AS features)"""
    return f"transform(if({_rlike_sql(text, _PREFILTER_PATTERN)}, {matches}, array()), c -> {candidate})"


def _match_spans_sql(text: str, pattern_index: int) -> str:
    """Build SQL for one pattern's matches, deriving positions from match and gap lengths."""
    spec = CANDIDATE_PATTERNS[pattern_index]
    pattern = sql_text(spec.pattern)
    strides = "transform(found, (value, i) -> length(gaps[i]) + length(value))"
    spans = f"""transform({prefix_scan(strides, "state.so_far + value")}, (passed, i) -> struct(
        {pattern_index} AS generator, '{spec.kind}' AS kind, passed + length(gaps[i]) AS start,
        found[i] AS value, regexp_replace(found[i], '[^0-9]++', '') AS digits,
        right(concat_ws('', get(found, i - 1), gaps[i]), {_CONTEXT_CHARS}) AS before,
        left(concat_ws('', gaps[i + 1], get(found, i + 1)), {_CONTEXT_CHARS}) AS after))"""
    gaps = f"if(size(found) > 0, split({text}, {pattern}), NULL)"
    return let(
        "found", f"regexp_extract_all({text}, {pattern}, 0)", let("gaps", gaps, spans)
    )

"""Synthetic annotated sentences for training the PII detector when a corpus has no annotations.

All values are generated from templates, so no real personal data is used.
"""

import json
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.pii_candidates import CUES, KINDS, NON_PII_CUES

# Template placeholders: # is a digit, N a digit from 2 to 9, O an octet, Y a year, H four hex
# digits, h one hex digit, W a word, and L the Luhn check digit of all preceding digits.
_PII_TEMPLATES = {
    "email": (
        "W.W@W.com",
        "W##@W.W.org",
        "WéW@W.fr",
        "W@WüW.de",
        "W [at] W [dot] com",
        "W.W(at)W.net",
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "H:H:H:h:H:H:hh:H",
        "2001:H::H:h",
        "fe80::H:H",
    ),
    "card": (
        "4##############L",
        "51#############L",
        "6011###########L",
        "37############L",
        "36###########L",
        "4### #### #### ###L",
        "55##-####-####-###L",
        "4###.####.####.###L",
        "34## ###### ####L",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+1-N##-N##-####",
        "+44 N# #### ####",
        "+33 N ## ## ## ##",
        "+49 N# #######",
        "+N#########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N.##.##.##.##",
        "0N# #### ####",
    ),
}
_CUED_PII_TEMPLATES = {
    "card": ("4###############", "5### #### #### ####"),
    "phone": ("N#########", "0##########", "N##-####", "N## ### ###", "0N#/#######"),
}
_NON_PII_TEMPLATES = (
    "Y-0N-1#",
    "1#.0N.Y",
    "0N/1#/Y",
    "Y-0N-1# 1#:3#:0#",
    "1#:2#:3#",
    "Y-Y",
    "Y Y Y",
    "Y Y Y Y",
    "1############",
    "1#########",
    "N#######",
    "N##############",
    "N#################",
    "978-#-###-#####-#",
    "978##########",
    "N ### ###",
    "N#.###.###",
    "$N######.##",
    "N## ### ### €",
    "#.########",
    "#.##############",
    "N# N# N# N# N#",
    "N# N## # N###",
    "N####-####",
    "#.#.#",
    "O.O.O.O.O",
    "9##.O.O.O",
    "O.O.3##.O",
    "hh:hh:hh:hh:hh:hh",
    "a::b",
    "abc::def",
    "W@W",
    "W@#.#.#",
    "HHHHHHHHHH",
    "W=HHHHhh",
    "W=###############aH",
    "Ha###############",
    "HH-H-H-H-HHH",
    "N#",
    "Y",
)
_PREFIXES = ("", "W W ", "W. ", "W, W\n", "W (", 'W "')
_SUFFIXES = (" ", " ", " W W ", ", W ", ". W ", ") ", "\n")


def synthetic_examples(spark: SparkSession, size: int) -> DataFrame:
    """Generate `size` deterministic examples with `text` and its `spans` (kind, start, end)."""
    rng = random.Random(0)
    sentences = json.dumps([_generate_sentence(rng) for _ in range(size)])
    schema = "array<struct<text string, spans array<struct<kind string, start int, end int>>>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(sentences), schema)))


def _generate_sentence(rng: random.Random) -> dict:
    """Generate an annotated sentence with one or two values, which may be adjacent."""
    text = _fill_template(rng.choice(_PREFIXES), rng)
    spans = []
    for _ in range(rng.randint(1, 2)):
        kind, cue, value = _generate_value(rng)
        text += cue and rng.choice([cue, cue.title()]) + rng.choice([" ", ": ", " is "])
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += value + _fill_template(rng.choice(_SUFFIXES), rng)
    return {"text": text.rstrip(), "spans": spans}


def _generate_value(rng: random.Random) -> tuple[str | None, str, str]:
    """Return a random (kind, cue, value). The kind is None for non-PII, and the cue may be empty."""
    draw = rng.random()
    non_pii_cue = rng.choice(["", rng.choice(NON_PII_CUES)])
    if draw < 0.45:
        kind = rng.choice([*KINDS, "phone"])
        cue = rng.choice(["", rng.choice(CUES[kind])])
        return kind, cue, _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
    if draw < 0.65:
        kind = rng.choice(list(_CUED_PII_TEMPLATES))
        value = _fill_template(rng.choice(_CUED_PII_TEMPLATES[kind]), rng)
        if draw < 0.55:
            return kind, rng.choice(CUES[kind]), value
        return None, non_pii_cue, value
    return None, non_pii_cue, _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.randint(0, 9),
        "N": lambda: rng.randint(2, 9),
        "O": lambda: rng.randint(0, 255),
        "Y": lambda: rng.randint(1950, 2030),
        "H": lambda: f"{rng.getrandbits(16):04x}",
        "h": lambda: f"{rng.getrandbits(4):x}",
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))),
    }
    filled = re.sub("[#NOYHhW]", lambda match: str(generators[match[0]]()), template)
    digits = [int(digit) for digit in reversed(filled) if digit.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return filled.replace("L", str(-luhn_sum % 10))

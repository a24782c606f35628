"""Generate synthetic training data for the PII tagger when no manual labels are available.

Corpus excerpts provide realistic context and are labelled with the standard patterns. Synthetic
values are inserted between them: PII in many formats beyond the standard ones, and hard negatives
such as dates, prices and serial numbers. None of these values comes from a real person.
"""

import re
from collections.abc import Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, digits

from tallyhouse.llm.pii_patterns import luhn_remainder, find_standard_spans
from tallyhouse.llm.tagger import Span

# Template placeholders: # is a digit, N a digit from 2 to 9, B an integer from 0 to 255, H a
# hexadecimal digit, W a word and C the Luhn check digit.
_PII_TEMPLATES = {
    "email": (
        "W@W.com|W.W@W.org|W.##@W#.W.com|W_W#@W-W.net|W+W@W.W.W|W[at]W[dot]com|W [at] W [dot] org|"
        "W.W(at)W.W|W (at) W (dot) net|W.W [at] W.com"
    ),
    "ip": (
        "B.B.B.B|B.B.B.B|2HHH:HHH:HHHH:HH:HHHH:HHHH:HHH:HHHH|2HHH:HHH::HHHH:HHH:HHHH|"
        "fe80::HHHH:HH:H"
    ),
    "card": (
        "N##############C|N### #### #### ###C|N###-####-####-###C|N###.####.####.###C|"
        "3### ###### ####C"
    ),
    "phone": (
        "+1 (###) ###-####|+N# ## #### ####|+N#########|+N# # ## ## ## ##|+1-N##-###-####|"
        "(N##) ###-####|N##-###-####|N##.###.####|0N# #### ####|0N ## ## ## ##|0N#/#######"
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "20##-0#-1#|1#.0#.19##|1#/0#/20##|20##-0#-2# 1#:##|1#:##:##|19##-20##|19##|#|##|###|#.#|#.#.#|"
    "v#.##.#|$#,###.##|#,###,###|##%|N########|N#########|isbn 978-#-###-#####-#|#.#####|(#)|[##]|"
    "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH|HHHHHHHH-HHHH-HHHH-HHHH|W.com|www.W.org/W|@W|W.W|W_W|W-W|"
    "(W)|[W]|W at W|W: W|W##|+##|-#.##"
)
# (prefix, suffix) delimiters placed around a generated value.
_CONTEXT_DELIMITERS = [(" ", " ")] * 6 + [
    ("\n", "\n"),
    (": ", ". "),
    (" ", ", "),
    (" ", ".\n"),
    (" (", ") "),
    (" <", "> "),
    ('="', '" '),
    (" | ", " | "),
]


def generate_labelled_examples(
    excerpts: Sequence[str], n_examples: int = 3000, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``(text, spans)`` examples mixing synthetic values with excerpts or random words."""
    rng = Random(seed)
    examples = []
    for _ in range(n_examples):
        segments = []
        for kind in rng.choices([*_PII_TEMPLATES, None, None, None], k=4):
            value = _generate_value(
                rng.choice(
                    _PII_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES).split("|")
                ),
                rng,
            )
            prefix, suffix = rng.choice(_CONTEXT_DELIMITERS)
            if rng.random() < 0.1:
                suffix = rng.choice("!?;*#$%&") * rng.randint(1, 3) + " "
            filler = _sample_filler_text(excerpts, rng) if rng.random() < 0.7 else ""
            segments += [
                (filler, find_standard_spans(filler)),
                (prefix if filler else "", []),
                (value, [Span(kind, 0, len(value))] if kind else []),
                (suffix, []),
            ]
        # Randomly trim the outer segments so that some examples start or end with a value.
        examples.append(
            _concat_with_spans(segments[rng.choice((0, 2)) : rng.choice((-1, None))])
        )
    return examples


def _concat_with_spans(
    segments: Sequence[tuple[str, list[Span]]],
) -> tuple[str, list[Span]]:
    text, spans = "", []
    for segment, segment_spans in segments:
        spans += [
            Span(kind, len(text) + start, len(text) + end)
            for kind, start, end in segment_spans
        ]
        text += segment
    return text, spans


def _sample_filler_text(excerpts: Sequence[str], rng: Random) -> str:
    words = rng.choice(excerpts).split(" ") if excerpts and rng.random() < 0.8 else []
    if not any(words):
        words = [
            _random_word(rng) + rng.choice(["", "", "", ",", "."]) for _ in range(6)
        ]
    start = rng.randrange(len(words))
    return " ".join(words[start : start + rng.randint(1, 6)])


def _random_word(rng: Random) -> str:
    letters = ascii_letters if rng.random() < 0.15 else ascii_lowercase
    return "".join(rng.choices(letters, k=rng.randint(2, 10)))


def _generate_value(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(digits),
        "N": lambda: rng.choice(digits[2:]),
        "B": lambda: str(rng.randrange(256)),
        "H": lambda: rng.choice(digits + "abcdef"),
        "W": lambda: _random_word(rng),
    }
    value = re.sub("[#NBHW]", lambda match: generators[match[0]](), template)
    if template.endswith("C"):
        return value[:-1] + str(-luhn_remainder(re.sub("[^0-9]", "", value) + "0") % 10)
    return value

"""Generate labeled training examples by inserting synthetic PII between the words of an unlabeled corpus.

The inserted values include formats that the regex patterns miss, and hard negatives that must stay unlabeled.
"""

import random
import re
import string
from collections.abc import Sequence

from wayfold.llm.pii_patterns import find_pattern_spans
from wayfold.llm.tagger import Span

# Template syntax: < and > delimit the labeled span, and {d2-4} expands to 2-4 characters from alphabet "d".
_ALPHABETS = {
    "a": string.ascii_lowercase,
    "d": string.digits,
    "h": "0123456789abcdef",
    "K": string.ascii_uppercase + "234567",
    "m": string.ascii_letters + string.digits,
}
_PII_TEMPLATES = {
    "email": (
        "<{a3-9}.{d1-2}@{a3-7}{d0-1}.{a4-7}.com>",
        "<{m1-1}{a2-9}@{a3-9}.{a2-3}>",
        "<{a1-7}_{a3-8}{d0-2}@{a3-9}.org>",
        "<{a3-9} [at] {a3-9} [dot] {a2-3}>",
        "<{a3-6}.{a3-7}(at){a3-9}.{a2-3}>",
    ),
    "ip": (
        "<{d1-3}.{d1-3}.{d1-3}.{d1-3}>",
        "<{h4-4}:{h3-4}:{h1-4}:{h1-4}:{h1-4}:{h1-4}:{h1-4}:{h1-4}>",
        "<{h4-4}:{h3-4}::{h1-4}:{h1-4}>",
    ),
    "card": (
        "<{d15-16}>",
        "<{d4-4} {d4-4} {d4-4} {d4-4}>",
        "<{d4-4}-{d4-4}-{d4-4}-{d4-4}>",
        "<{d4-4} {d6-6} {d5-5}>",
    ),
    "phone": (
        "<+{d1-2} ({d3-3}) {d3-3}-{d4-4}>",
        "<+{d1-3} {d2-3} {d3-4} {d3-4}>",
        "<({d3-3}) {d3-3}-{d4-4}>",
        "<{d3-3}-{d3-3}-{d4-4}>",
        "<{d3-3}.{d3-3}.{d4-4}>",
    ),
    "secret": (
        "password=<{m10-20}>",
        "password=<{h12-24}>",
        'token = "<{h24-40}>"',
        "api_key: <{m20-32}>",
        "<AKIA{K16-16}>",
    ),
}
_NON_PII_TEMPLATES = (
    "{d1-6}",
    "{d4-4}-{d2-2}-{d2-2}",
    "{d1-2}/{d1-2}/{d4-4}",
    "{d1-2}:{d2-2}",
    "{d1-2}.{d1-2}",
    "v{d1-1}.{d1-2}.{d1-2}",
    "${d1-3},{d3-3}.{d2-2}",
    "({d4-4})",
    "{d1-2}%",
    "https://{a3-9}.com/{a2-8}/{d1-4}",
    "{a2-6}={d1-3}",
    "@{a4-9}",
)


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` examples mixing excerpts of ``texts`` with synthetic values. Regex matches are labeled too."""
    rng = random.Random(seed)
    texts = [text for text in texts if text] or [_fill_template("{a1-9} " * 2000, rng)]
    return [_generate_example(rng.choice(texts), rng) for _ in range(count)]


def _generate_example(source_text: str, rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 6)):
        start = source_text.rfind(" ", 0, rng.randrange(len(source_text))) + 1
        excerpt = "".join(
            source_text[start : start + rng.randint(0, 70)].rpartition(" ")[:2]
        )
        spans += [
            (kind, len(text) + start, len(text) + end)
            for kind, start, end in find_pattern_spans(excerpt)
        ]
        text += excerpt
        if rng.random() < 0.3:
            text += _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
        else:
            kind = rng.choice(list(_PII_TEMPLATES))
            prefix, value, suffix = re.split(
                "[<>]", _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
            )
            spans.append((kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix
        text += rng.choice([" ", " ", " ", ", ", ". ", ".\n", "\n"])
    return text[:-1], spans


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
            )
        )

    return re.sub(r"\{(\w)(\d+)-(\d+)\}", expand_placeholder, template)

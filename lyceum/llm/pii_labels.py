"""Generates training data for an unlabelled corpus by inserting synthetic PII and hard negatives into its text.

The templates include formats that the regexes miss: national phone numbers, mistyped card numbers and obfuscated
email addresses. No real PII is used for training.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, pmod

from lyceum.llm.corpus import sample_by_hash, clean_text
from lyceum.llm.tagger import TRAINING_WINDOW, LabelledText, Span

# Template placeholders: # is a digit, N a number up to 255, H a hex digit, W a word, M a mailbox and D a hostname.
PII_TEMPLATES = {
    "email": ["M@D", "M@D", "M@D", "M [at] D", "M(at)D", "W [at] W [dot] com"],
    "ip": ["N.N.N.N", "N.N.N.N", "10.#.#.N", "192.168.#.##"],
    "card": [
        "################",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "+# ### ### ####",
        "+#-###-###-####",
        "+## ## #### ####",
        "+## # ## ## ## ##",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "0## #### ####",
    ],
}
HARD_NEGATIVE_TEMPLATES = [
    *[
        "#",
        "##",
        "###",
        "####",
        "######",
        "##%",
        "$##.##",
        "#,###,###",
        "(####)",
        "[##]",
        "####-####",
        "+##",
    ],
    *[
        "#.#",
        "version #",
        "W-W #.#",
        "v#.##.#",
        "#.#####",
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##:##",
    ],
    *[
        "H" * 32,
        "H" * 40,
        f'W = "{"H" * 40}"',
        f'"{"H" * 64}"',
        "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
        "HHHHHHH",
    ],
    *["@W", "W @ W", "D", "https://D/W", "W.W", "W##", "(W)", "[W]", "W_W"],
]
MAILBOX_TEMPLATES = ["W", "W.W", "W_W", "W##", "W.##", "W-W", "W+W"]
HOST_TEMPLATES = [
    "W.com",
    "W.org",
    "W.net",
    "W.edu",
    "W.de",
    "W.co.uk",
    "W.W.com",
    "W#.W.com",
    "W-W.io",
]

LEADING_DELIMITERS = [" "] * 12 + ["\n", ": ", " (", " <", ' "', "="]
TRAILING_DELIMITERS = [" "] * 12 + ["\n", ". ", ", ", ".\n", ") ", "> ", '" ', "; "]
SPECIAL_CHARACTERS = "!?#$%&*|"

EXCERPT_CHARS = 400


def sample_prose(documents: DataFrame, limit: int) -> list[str]:
    """Sample up to ``limit`` documents by id and take up to ``EXCERPT_CHARS`` from each at a hash-based offset."""
    text = clean_text()
    start = pmod(F.hash(text), greatest(F.length(text) - EXCERPT_CHARS, lit(0)) + 1) + 1
    excerpts = documents.select(
        "doc_id", text.substr(start, lit(EXCERPT_CHARS)).alias("excerpt")
    )
    return sorted(
        {row.excerpt for row in sample_by_hash(excerpts, limit, "doc_id").collect()}
    )


def generate_synthetic_examples(
    prose: Sequence[str], count: int, seed: int = 0
) -> list[LabelledText]:
    """Generate ``count`` short texts with up to two values each. If ``prose`` is empty, the context is random words."""
    generator = _ExampleGenerator(prose, Random(seed))
    return [generator.example() for _ in range(count)]


class _ExampleGenerator:
    def __init__(self, prose: Sequence[str], rng: Random) -> None:
        self.random = rng
        # Drop words containing a digit or "@", since they may be unlabelled PII.
        cleaned = sorted(
            re.sub(
                r"\S+", lambda word: "" if re.search("[0-9@]", word[0]) else word[0], p
            )
            for p in prose
        )
        self.prose = [text for text in cleaned if len(text) >= TRAINING_WINDOW]
        self.prose += [self._gibberish() for _ in range(max(100, len(self.prose) // 3))]
        self.words = sorted(set(re.findall(r"\b[a-z]{2,12}\b", " ".join(self.prose))))

    def example(self) -> LabelledText:
        rng, body, spans = self.random, "", []
        for _ in range(rng.choice([1, 1, 2])):
            kind = rng.choice([*PII_TEMPLATES, None, None, None])
            value = self._fill(
                rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES))
            )
            prefix = (
                rng.choice(LEADING_DELIMITERS)
                if not body
                else rng.choice(["", self._prose(8) + " "])
            )
            suffix = rng.choice(
                [
                    *TRAILING_DELIMITERS,
                    *(
                        char * rng.randint(1, 3) + " "
                        for char in rng.sample(SPECIAL_CHARACTERS, 2)
                    ),
                ]
            )
            if len(body + prefix + value + suffix) <= TRAINING_WINDOW:
                spans += (
                    [Span(kind, len(body + prefix), len(body + prefix + value))]
                    if kind
                    else []
                )
                body += prefix + value + suffix
        remaining = TRAINING_WINDOW - len(body)
        left_context = self._prose(
            rng.randint(remaining // 4, remaining - remaining // 4)
        )
        text = left_context + body + self._prose(remaining - len(left_context))
        spans = [
            Span(kind, start + len(left_context), end + len(left_context))
            for kind, start, end in spans
        ]
        # Occasionally crop the context so that values also appear at the start or end of a text.
        lo = (
            spans[0].start
            if spans and rng.random() < 0.1
            else rng.choice([0] * 9 + [len(left_context)])
        )
        hi = (
            spans[-1].end
            if spans and rng.random() < 0.1
            else rng.choice([None] * 9 + [len(left_context + body)])
        )
        return LabelledText(
            text[lo:hi],
            [Span(kind, start - lo, end - lo) for kind, start, end in spans],
        )

    def _fill(self, template: str) -> str:
        return "".join(map(self._draw, template))

    def _draw(self, symbol: str) -> str:
        match symbol:
            case "#":
                return self.random.choice(string.digits)
            case "H":
                return self.random.choice("0123456789abcdef")
            case "N":
                return str(self.random.randrange(256))
            case "W":
                return self.random.choice(self.words)
            case "M" | "D":
                return self._fill(
                    self.random.choice(
                        MAILBOX_TEMPLATES if symbol == "M" else HOST_TEMPLATES
                    )
                )
        return symbol

    def _prose(self, length: int) -> str:
        text = self.random.choice(self.prose)
        start = self.random.randint(0, len(text) - length)
        return text[start : start + length]

    def _gibberish(self) -> str:
        letters = self.random.choice([string.ascii_lowercase] * 4 + ["é" * 26])
        return "".join(
            self.random.choices(
                letters * 8 + " " * 40 + ".,\n-'\":/?\t", k=EXCERPT_CHARS
            )
        )

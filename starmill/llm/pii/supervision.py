"""Synthetic PII training examples for an unlabelled corpus.

Random values in PII formats and similar-looking hard negatives are inserted between words from the
corpus. This gives known ground-truth spans and keeps real personal data out of the model.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from math import ceil
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from starmill.llm.frames import bounded_sample, map_batches, to_valid_text
from starmill.llm.pii.candidates import (
    CARD,
    CUES,
    EMAIL,
    IP,
    KINDS,
    OTHER_CUES,
    PHONE,
    passes_luhn,
)

# Placeholders: # = digit, N = digit 2-9, C = Luhn check digit, H = hex digit, B = integer 0-255,
# D = integer 1-12, Y = year, W = corpus word, T = top-level domain.
_PII_FORMATS = {
    EMAIL: (
        *("W@W.T", "W.W@W.T", "W.##@W#.W.T", "W_W#@W-W.T", "W+W@W.W.T", "W @ W.T"),
        *(
            "W [at] W [dot] T",
            "W(at)W.T",
            "W.W[at]W[dot]T",
            "W at W dot T",
            "W (at) W (dot) T",
        ),
    ),
    IP: (
        *("B.B.B.B", "B.B.B.B", "10.B.D.B", "B[.]B[.]B[.]B", "B.B.B[.]B"),
        *(
            "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
            "2HHH:HHH::HHHH:HH",
            "fe80::HHHH:HHH:HHHH",
        ),
    ),
    CARD: (
        *(
            "N##############C",
            "N### #### #### ###C",
            "N###-####-####-###C",
            "N###.####.####.###C",
        ),
        *("3### ###### ####C", "3#############C", "4###########C", "###############C"),
    ),
    PHONE: (
        *(
            "+1 (###) ###-####",
            "+1-N##-###-####",
            "+N# ## #### ####",
            "+N# # ## ## ## ##",
        ),
        *("+N##########", "+N# (0)## #######", "+N# ### ### ###", "00N# ### #######"),
        *(
            "(N##) ###-####",
            "N##-###-####",
            "N##.###.####",
            "N## ### ####",
            "1-8##-###-####",
        ),
        *(
            "0N ## ## ## ##",
            "0N.##.##.##.##",
            "0N## #######",
            "0N# #### ####",
            "0N#/#######",
        ),
    ),
}
# These formats count as PII only when preceded by a matching cue word.
_AMBIGUOUS_FORMATS = {
    CARD: ("N###############", "N### #### #### ####"),
    PHONE: ("N#########", "N##-####", "0##########", "N## ### ###"),
    IP: ("D.D.D.D",),
}
_NON_PII_FORMATS = (
    *(
        "Y-0N-1#",
        "1#.0N.Y",
        "D/1#/Y",
        "Y-Y",
        "Y - Y",
        "Y Y Y",
        "Y-0N-1# 1#:2#:3#",
        "1#:3#:4#",
    ),
    *("D.D.D", "D.D.D.D", "D.#.N###.B", "B.B.B.B.B.B", "N##.N##.9##.N##", "(Y) ##-###"),
    *("N ### ###", "N# ### ### ###", "N.###.###", "N,###,###.##"),
    *("N#.######", "N######", "N#######", "N########"),
    *(
        "978-#-###-#####-#",
        "978##########",
        "1#########",
        "1############",
        "N#####-######",
    ),
    *(
        "B B B B B B B",
        "D D ## D ## ## D D ##",
        "N### N## N#### N#",
        "W-Y-######",
        "W########",
    ),
    *(
        "H" * 32,
        "H" * 40,
        "H########H###########HH",
        "HHHHHHHH-####-4###-####-HHHHHHHHHHHH",
    ),
    *("HH:HH:HH:HH:HH:HH", "W@2x.png", "W@3x.jpg", "W@D.D.D", "W at W.T", "W @W.W"),
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "info")


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 8000, text: str = "text"
) -> DataFrame:
    """Generate about ``n_examples`` short rows of ``text`` and ``spans``, even from a small corpus.

    Words are drawn from a sample of at most a tenth as many documents. Empty input returns no rows.
    """
    texts_df = docs.select("doc_id", to_valid_text(text).alias("text"))
    n_docs = texts_df.count()
    n_sources = max(1, min(n_docs, n_examples // 10))
    examples_per_source = ceil(n_examples / n_sources)

    def generate_batch(seeds: pa.Array, sources: pa.Array) -> list:
        examples = []
        for seed, source in zip(seeds.to_pylist(), sources):
            rng, words = Random(seed), re.findall(
                r"[^\W\d_]{1,20}", source.as_py()
            ) or ["word"]
            examples += [
                _generate_example(rng, words) for _ in range(examples_per_source)
            ]
        return list(zip(*examples))

    seeded_df = texts_df.select(xxhash64("doc_id", "text").alias("seed"), "text")
    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return map_batches(
        bounded_sample(seeded_df, n_sources, "seed", n_docs), generate_batch, schema
    )


def _generate_example(rng: Random, words: Sequence[str]) -> tuple[str, list[tuple]]:
    def generate_filler() -> str:
        n_words = rng.choice((0, 3, 4, 5, 6))
        return "".join(f"{word} " for word in rng.choices(words, k=n_words))

    text, spans = generate_filler(), []
    for _ in range(rng.choice((1, 1, 2))):
        kind, template, cue = _sample_format(rng)
        prefix, suffix = rng.choice(
            [("", "")] * 6 + [("", "."), ("", ","), ("<", ">"), '""']
        )
        text += (cue and cue + rng.choice((" ", ": ", " no. ", " is "))) + prefix
        value = _fill_format(rng, template, words)
        if kind is not None:
            spans.append((KINDS[kind], len(text), len(text) + len(value)))
        text += f"{value}{suffix} {generate_filler()}"
    return text.rstrip(), spans


def _sample_format(rng: Random) -> tuple[int | None, str, str]:
    """Sample a PII kind (``None`` for non-PII), a format template and a cue word (may be empty)."""
    draw, has_cue = rng.random(), rng.random() < 0.3
    if draw < 0.4:
        kind = rng.choice([*_PII_FORMATS, PHONE])
        return kind, rng.choice(_PII_FORMATS[kind]), rng.choice(CUES[kind]) * has_cue
    kind = rng.choice([*_AMBIGUOUS_FORMATS])
    if draw < 0.47:
        return kind, rng.choice(_AMBIGUOUS_FORMATS[kind]), rng.choice(CUES[kind])
    template = rng.choice(_AMBIGUOUS_FORMATS[kind] if draw < 0.55 else _NON_PII_FORMATS)
    return None, template, rng.choice(OTHER_CUES) * has_cue


def _fill_format(rng: Random, template: str, words: Sequence[str]) -> str:
    choices = {
        "#": range(10),
        "N": range(2, 10),
        "H": "0123456789abcdef",
        "B": range(256),
        "D": range(1, 13),
        "Y": range(1950, 2040),
        "W": words,
        "T": _TOP_LEVEL_DOMAINS,
    }
    value = ""
    for char in template:
        if char == "C":
            digits = re.sub("[^0-9]", "", value)
            value += next(
                check_digit
                for check_digit in "0123456789"
                if passes_luhn(digits + check_digit)
            )
        else:
            value += str(rng.choice(choices.get(char, char)))
    return value

"""Finding the files of published tokenizers. They are read once and sent along with the tasks."""

from __future__ import annotations

import os
import re
from itertools import groupby
from pathlib import Path

import regex
import tiktoken

# How byte-level BPE vocabularies cut a text into the pieces that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A file in ``folder``, by default the one that the variable ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder) / name


def recent_characters() -> re.Pattern | None:
    """Matches the letters and digits, if any, that are too new for ``tiktoken``'s Unicode."""
    kind = r"[\p{L}\p{N}]"
    single_bytes = {bytes([value]): value for value in range(256)}
    known = "".join(regex.findall(kind, "".join(map(chr, range(0x110000)))))
    probe = tiktoken.Encoding(
        "", pat_str=kind, mergeable_ranks=single_bytes, special_tokens={}
    )
    recent = sorted(set(known) - set(probe.decode(probe.encode_ordinary(known))))
    if not recent:
        return None
    runs = (
        [*run] for _, run in groupby(enumerate(recent), lambda at: ord(at[1]) - at[0])
    )
    ranges = "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
    # The one wide range rules out most characters before the many narrow ones are tried.
    return re.compile(f"[{recent[0]}-{recent[-1]}](?<=[{ranges}])")

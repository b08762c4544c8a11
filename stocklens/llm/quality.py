"""Quality rules for texts: length, and how much of a text repeats itself.

Characters inside repeated runs of words are measured for several run lengths
at once, with rolling hashes, and so are characters in repeated lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.corpus import packed, texts, unpacked
from stocklens.llm.windows import Rolling, word_units

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
#: A text with fewer words fails, and so does one with a larger percentage of words in repeated runs of three.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Largest share of characters in repeated runs of so many words.
RUNS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest shares of repeated lines, and of characters in them.
MOST_LINES, MOST_LINE_CHARS = 0.30, 0.20
#: Shares are taken of at least so many lines and characters: one line that comes twice says nothing of a short text.
FEW_LINES, FEW_CHARS = 10, 1000
#: Most symbols for each word.
MOST_SYMBOLS = 0.1

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, repetition double, base_failed boolean, kept boolean"
MEASURE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [("repetition", pa.float64()), ("base_failed", pa.bool_()), ("kept", pa.bool_())]
)


def characters(text: bytes) -> int:
    return len(text.decode())


def in_repeated_runs(rolling: Rolling, n_words: int, size: int, later: bool) -> np.ndarray:
    """Which words lie in a run of ``size`` words found more than once; with
    ``later``, the first of equal runs doesn't count."""
    edges = np.zeros(n_words + 1, np.int64)
    if n_words >= size:
        _, first, run, count = np.unique(rolling.all(size), return_index=True, return_inverse=True, return_counts=True)
        again = count[run] > 1
        if later:
            again[first] = False
        starts = np.flatnonzero(again)
        edges[starts] += 1
        edges[starts + size] -= 1
    return np.cumsum(edges[:-1]) > 0


def measure(text: bytes) -> dict:
    """What ``judge_quality`` says of one text."""
    words = text.split()
    n = len(words)
    sizes = np.fromiter(map(len, words) if text.isascii() else map(characters, words), np.int64, n)
    total = int(sizes.sum())
    seen, repeated, repeated_chars, lines = set(), 0, 0, 0
    for line in text.split(b"\n"):
        if line and not line.isspace():
            lines += 1
            if line in seen:
                repeated += 1
                repeated_chars += sum(map(characters, line.split()))
            seen.add(line)
    rolling = Rolling(word_units(text))
    triples = int(in_repeated_runs(rolling, n, 3, later=False).sum())
    failed = n < LEAST_WORDS or 100 * triples > MOST_REPEATED * n
    # The most that any measure takes of what it may.
    chars = max(total, FEW_CHARS)
    share = max(repeated / max(lines, FEW_LINES) / MOST_LINES, repeated_chars / chars / MOST_LINE_CHARS)
    for size, most in RUNS.items():
        covered = in_repeated_runs(rolling, n, size, later=True)
        if not covered.any():
            break  # nor is any longer run repeated
        share = max(share, int(sizes[covered].sum()) / chars / most)
    symbols = int(SYMBOLS[np.frombuffer(text, np.uint8)].sum())
    return {
        "n_words": n, "word_chars": total, "n_symbols": symbols, "n_dup_lines": repeated,
        "n_repeat_words": triples, "repetition": share, "base_failed": failed, "kept": not failed and share <= 1 and symbols <= MOST_SYMBOLS * n,
    }


def judge_quality(documents: DataFrame) -> DataFrame:
    """``documents`` with the measures of ``MEASURES`` for each text.

    Words are what stands between ASCII white space. ``word_chars`` counts
    their characters, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that equal an earlier line, and
    ``n_repeat_words`` words in runs of three that occur more than once.
    ``base_failed`` marks texts of under 50 words or with over half of them in
    such runs. ``repetition`` is the largest ratio of a repetition measure to
    its limit; a text that didn't fail is ``kept`` if that is at most one and
    there is at most one symbol for ten words. A null text has no words. Columns of those names are
    replaced.
    """

    def work(text: pa.Array) -> pa.Array:
        return pa.array([measure(t) for t in texts(text)], MEASURE_TYPE)

    judged = packed(documents).select("all", F.arrow_udf(work, MEASURES)("all.text").alias("found"))
    return unpacked(judged, documents, {f.name: F.col(f"found.{f.name}") for f in MEASURE_TYPE})

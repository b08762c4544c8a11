"""Removing passages that repeat an earlier passage of the corpus.

Runs of ``words`` consecutive words are windows, each anchored at a core of a
few words inside it. Consecutive windows with the same anchor are joined up
before anything is shuffled. Spark joins then find by their hashes those that
occur again, which are settled as a whole; only where copies part ways are
single windows compared (see ``windows``). The place of the first copy decides
what stays.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from stocklens.llm.corpus import cut_documents, joined, keeps, texts
from stocklens.llm.windows import copied_parts, gathered, parting_spans, repeated_spans, repeated_windows, word_units

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Words in the core that anchors a window.
CORE = 5


def without_words(text: pa.Array, parts: pa.Array) -> pa.Array:
    """Each text without the words in its parts, which are (first, last + 1)
    word numbers; white space between kept words stays as it was."""
    out = []
    for t, own in zip(texts(text), parts.to_pylist(), strict=True):
        if not own:
            out.append({"text": t, "n_units": len(t.split()), "n_removed": 0, "n_spans": 0})
            continue
        ends = [(m.start(), m.end()) for m in WORD.finditer(t)]
        kept, at, removed, runs = [], 0, 0, 0
        for start, end in joined(own):
            kept.append(t[ends[at][0] : ends[start][0]] if at < start else b"")
            removed, runs, at = removed + end - start, runs + 1, end
        kept.append(t[ends[at][0] :] if at < len(ends) else b"")
        out.append({"text": b"".join(kept), "n_units": len(ends), "n_removed": removed, "n_spans": runs})
    return keeps(out)


def drop_repeated_passages(documents: DataFrame, words: int = 20) -> DataFrame:
    """``documents`` with every word removed that lies in a run of ``words``
    words which also starts earlier: in a document of smaller ``doc_id``, or
    before in the same document.

    Words are what stands between ASCII white space, compared as they are.
    Runs are judged on the input, not on what is left. A null text counts as
    empty and stays null; rows with a null ``doc_id`` come before all others,
    and rows that share an id count as one document, so that equal rows don't
    remove each other. All columns are kept, ``text`` is replaced, and
    ``n_words``, ``n_removed`` and ``n_spans`` (runs removed) are added, in
    place of any columns of those names.
    """
    paths, different = repeated_spans(documents, word_units, words, min(CORE, words))
    whole = copied_parts(paths, different, words, keep_first=True)
    branching = repeated_windows(documents, parting_spans(different), word_units, words, keep_first=True)
    return cut_documents(documents, gathered(whole.unionByName(branching)), without_words, "n_words")

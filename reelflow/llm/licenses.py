"""License texts and notices in documents, by the Dice coefficient of word bigrams with known ones."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelflow.llm.shared import id_and_bytes, read_documents

#: Short public notices by which a text states its license.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Released under the 3-Clause BSD License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Released under the ISC License.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
#: Least Dice coefficient of a match.
LEAST_DICE = 0.8

_WORD = re.compile(r"[^\W_]+")


class Template(NamedTuple):
    name: str
    bigrams: Counter
    size: int


class Found(NamedTuple):
    common: int
    dice: float
    start: int
    stop: int
    name: str


class _Vocabulary(dict):
    """Numbers of the words of all templates; 0 for any other word and for the edges of a text."""

    def __missing__(self, word: str) -> int:
        return 0


def known_templates() -> list[tuple[str, str]]:
    """(license, text) of all notices and full texts."""
    texts = sorted((Path(__file__).parent / "license_texts").glob("*.txt"))
    return [*NOTICES.items(), *((path.stem, path.read_text(encoding="utf-8")) for path in texts)]


def best_end(words: list[int], start: int, step: int, template: Template, longest: int) -> tuple[float, int, int]:
    """(dice, common bigrams, last word) of the most similar span that begins at ``start`` and goes on by ``step``.

    The edges of a span count as words, so that a single word has bigrams too.
    """
    bigrams, left = template.bigrams, {}
    outer = (0, words[start]) if step > 0 else (words[start], 0)
    common, best, at = int(outer in bigrams), (0.0, 0, start), start
    for size in range(2, longest + 1):
        edge = (words[at], 0) if step > 0 else (0, words[at])
        whole = common + (edge in bigrams)
        best = max(best, (2 * whole / (size + template.size), whole, at), key=lambda b: b[0])
        at += step
        if not 0 <= at < len(words):
            break
        pair = (words[at - 1], words[at]) if step > 0 else (words[at], words[at + 1])
        if pair in bigrams:
            free = left.get(pair, bigrams[pair])
            common += free > 0
            left[pair] = free - 1
    return best


def find_template(words: list[int], hits: np.ndarray, template: Template, least: float) -> Iterator[Found]:
    """Spans of ``words`` similar to a template; ``hits`` are the places of its bigrams.

    Two texts of ``a`` and ``b`` bigrams share ``min(a, b)`` at most, which
    bounds the size of a span and the hits in it, two of them at its edges.
    """
    longest = int(template.size * (2 - least) / least + 1e-9)
    need = max(int(np.ceil(template.size * least / (2 - least) - 1e-9)) - 2, 1)
    if len(hits) < need:
        return
    after = 0
    for start in hits[:len(hits) - need + 1][hits[need - 1:] - hits[:len(hits) - need + 1] < longest].tolist():
        if start < after:
            continue
        _, _, stop = best_end(words, start, 1, template, longest)
        _, _, first = best_end(words, stop, -1, template, longest)
        dice, common, stop = best_end(words, first, 1, template, longest)
        if dice >= least and first >= after:
            yield Found(common, dice, first, stop + 1, template.name)
            after = stop + 1
        else:  # the ends were moved to their best places, so close starts of a long text lead to the same span
            after = max(after, start + 1 + template.size // 20)


def scan_licenses(docs: DataFrame, notices: Iterable[tuple[str, str]] | Mapping[str, str] | None = None,
                  least: float = LEAST_DICE) -> DataFrame:
    """(doc_id, license, dice, line, n_notices, licenses) for every row of ``docs``.

    Spans of words are compared with the templates, across line breaks and
    inside longer lines; of overlapping ones the one with most in common
    counts. ``license`` is the best match, of equals the earliest, ``line``
    where it begins; both are null where there is none or the text is null or
    empty. ``licenses`` lists all that occur, sorted. Only doc_id and text are read.
    """
    pairs = known_templates() if notices is None else list(notices.items() if isinstance(notices, Mapping) else notices)
    vocabulary, templates = _Vocabulary(), []
    for name, text in pairs:
        words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in _WORD.findall(text.lower())]
        if words:
            templates.append(Template(name, Counter(zip([0, *words], [*words, 0])), len(words) + 1))
    width = len(vocabulary) + 1
    codes = [np.array([a * width + b for a, b in t.bigrams if a and b], np.int64) for t in templates]
    every = np.unique(np.concatenate([*codes, np.zeros(1, np.int64)]))
    member = np.array([np.isin(every, c) for c in codes]).reshape(len(codes), len(every))

    def matches(text: str) -> list[Found]:
        words = _WORD.findall(text)
        ids = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
        at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        code = ids[at] * width + ids[at + 1]
        slot = np.minimum(np.searchsorted(every, code), len(every) - 1)
        known = every[slot] == code
        at, slot = at[known], slot[known]
        numbers, found = ids.tolist(), []
        for template, mine in zip(templates, member):
            # the first bigram of a template holds its first word, here the only one
            hits = at[mine[slot]] if template.size > 2 else np.flatnonzero(ids == next(iter(template.bigrams))[1])
            found += find_template(numbers, hits, template, least)
        kept: list[Found] = []
        for f in sorted(found, key=lambda f: (-f.common, -f.dice, f.start, f.name)):
            if all(f.stop <= k.start or k.stop <= f.start for k in kept):
                kept.append(f)
        return kept

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body in batch.column("body"):
                text = body.as_py().decode(errors="replace").lower()
                found = matches(text)
                best = min(found, key=lambda f: (-f.dice, f.start, f.name), default=None)
                line = best and text.count("\n", 0, next(islice(_WORD.finditer(text), best.start, None)).start())
                rows.append((best and best.name, best and best.dice, line, len(found), sorted({f.name for f in found})))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, kinds))], names)

    names = ["doc_id", "license", "dice", "line", "n_notices", "licenses"]
    kinds = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.list_(pa.string())]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_bytes(docs).mapInArrow(scan, f"doc_id {kind}, license string, dice double, line bigint, "
                                               "n_notices bigint, licenses array<string>")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Name the license texts and notices in every document."""
    return scan_licenses(read_documents(spark, folder))

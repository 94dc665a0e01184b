"""Finds licence notices and texts by MinHash bands over overlapping windows and exact shingle containment.

Texts and templates are compared as words without case and punctuation, in shingles of five words. Windows of twice a
template's size, each half overlapping the next, cover every place where the template can stand. A template is looked
up for a window if they agree in any of ``BANDS`` MinHash values; a window that holds it whole shares at least a quarter
of its shingles, which gives a chance of over 99.8 percent. The match then counts if the place contains at least 80
percent of the template's shingles. Every text is searched on its own, whatever stands beside it in the table.

Defined results: a template that stands several times in a text is found each time. Where templates overlap by more than
half, as a short notice within a whole licence or two versions of one licence, the one with more shingles in the text
counts. Repeated rows give repeated results. Null and empty texts and empty tables hold no notice. Templates of fewer
than five words are not searched for, and shingles that a template itself repeats are not compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mgtables.llm.decontamination import tokens

SHINGLE_WORDS = 5
BANDS = 24
LEAST_CONTAINMENT = 0.8
#: Shingles in the smallest half window; with one, every window is less than four times its template.
LEAST_STEP = 1
SLICE = 256

#: Common notices by licence identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                   "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
]

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
THE POSSIBILITY OF SUCH DAMAGE."""

#: Whole licences by identifier, without their copyright lines.
LICENSES = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
        "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
        FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED
        "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
        DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
        OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_NAMES} {_BSD_DISCLAIMER}"),
]

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Odd multipliers, one for each MinHash value.
_MULTIPLIERS = np.random.default_rng(1).integers(1, 1 << 63, BANDS, "uint64") * np.uint64(2) + np.uint64(1)


def _shingles(words: np.ndarray) -> np.ndarray:
    """Hash of every run of five word hashes."""
    n = max(len(words) - SHINGLE_WORDS + 1, 0)
    total = np.full(n, _BASE)  # not zero: the gap between texts would always hold the smallest hash
    for k in range(SHINGLE_WORDS if n else 0):
        total = (total ^ words[k : k + n]) * _BASE
        total ^= total >> np.uint64(29)
    return total


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), "int64", len(words)).view("uint64")


def _levels(lengths: np.ndarray, last: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each window step: the first shingle of each block, the blocks that the next one continues, and every second block.

    Blocks are counted from the start of each text and never hold shingles of two texts.
    """
    ends = np.cumsum(lengths)
    first = np.arange(int(ends[-1]))
    text = np.repeat(np.arange(len(lengths)), lengths)
    place, step = first - (ends - lengths)[text], 1
    while step <= last:
        even = np.flatnonzero(place % 2 == 0)
        yield step, first, np.flatnonzero(text[1:] == text[:-1]), even
        first, text, place, step = first[even], text[even], place[even] // 2, 2 * step


class Templates:
    """Templates by window size, with their MinHash values. Word hashes hold within one process only."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.names, self.sets, self.ranks = [], [], []
        self.by_step = defaultdict(lambda: [defaultdict(list) for _ in range(BANDS)])
        for name, text in notices:
            shingles = _shingles(_hashed(tokens(text)))
            values, ranks, counts = np.unique(shingles, return_index=True, return_counts=True)
            if not (counts == 1).any():
                continue
            step = LEAST_STEP
            while step < len(shingles):
                step *= 2
            for k, m in enumerate(_MULTIPLIERS):
                self.by_step[step][k][int((shingles * m).min())].append(len(self.names))
            self.names.append(name)
            self.sets.append(values[counts == 1])
            self.ranks.append(ranks[counts == 1])

    def candidates(self, shingles: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
        """Template, first shingle and step of each window that agrees with a template in some band."""
        if not self.by_step or not len(shingles):
            return []
        found, levels = set(), list(_levels(lengths, max(self.by_step)))
        for k, m in enumerate(_MULTIPLIERS):
            blocks = shingles * m
            for step, first, continued, even in levels:
                if step in self.by_step:
                    wanted, windows = self.by_step[step][k], blocks.copy()
                    windows[continued] = np.minimum(blocks[continued], blocks[continued + 1])
                    for at in np.flatnonzero(np.isin(windows, np.array(list(wanted), "uint64"))).tolist():
                        found.update((t, int(first[at]), step) for t in wanted[int(windows[at])])
                blocks = np.minimum.reduceat(blocks, even)
        return sorted(found)

    def occurrences(self, shingles: np.ndarray, t: int) -> Iterator[tuple[int, int, int]]:
        """First shingle, last shingle and number of the template's shingles of each place that holds enough of it."""
        own, ranks = self.sets[t], self.ranks[t]
        at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
        inside = np.flatnonzero(own[at] == shingles)
        order = ranks[at[inside]]
        # A new part begins where the template's order is broken; parts without a common shingle are one place.
        parts = np.split(np.arange(len(inside)), np.flatnonzero(order[1:] <= order[:-1]) + 1)
        seen, start, stop = set(), 0, 0
        for part in [*parts, None]:
            ranks_here = set() if part is None else set(order[part].tolist())
            if part is None or seen & ranks_here or (seen and inside[part[-1]] - start > 2 * len(own) + SHINGLE_WORDS):
                if seen and len(seen) >= LEAST_CONTAINMENT * len(own):
                    yield start, stop, len(seen)
                seen = set()
            if ranks_here:
                start = start if seen else int(inside[part[0]])
                seen, stop = seen | ranks_here, int(inside[part[-1]])

    def matches(self, texts: list[str | None]) -> Iterator[tuple[int, str, int, int, float]]:
        """Position of the text, licence, first word, words and containment of each notice."""
        parts = [_shingles(_hashed(tokens(t))) for t in texts]
        if not parts:
            return
        lengths = np.array([len(p) for p in parts])
        begins = np.cumsum(lengths) - lengths
        regions: dict[tuple[int, int], list[list[int]]] = defaultdict(list)
        for t, first, step in self.candidates(np.concatenate(parts), lengths):
            n = int(np.searchsorted(begins, first, side="right")) - 1
            start, stop = max(first - int(begins[n]) - step, 0), first - int(begins[n]) + 3 * step
            known = regions[n, t]
            if known and start <= known[-1][1]:
                known[-1][1] = max(stop, known[-1][1])
            else:
                known.append([start, stop])
        found = defaultdict(list)
        for (n, t), places in regions.items():
            for start, stop in places:
                for a, b, held in self.occurrences(parts[n][start:stop], t):
                    found[n].append((-held, -held / len(self.sets[t]), start + a, start + b + SHINGLE_WORDS, self.names[t]))
        for n in sorted(found):
            taken = np.zeros(lengths[n] + SHINGLE_WORDS, bool)
            for _, contained, start, stop, name in sorted(found[n]):
                if 2 * taken[start:stop].sum() <= stop - start:
                    taken[start:stop] = True
                    yield n, name, start, stop - start, -contained


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES + LICENSES) -> DataFrame:
    """A row for each licence notice in each document: where it starts, in words, and how much of the template it has."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices)
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE):
                part = whole.slice(at, SLICE)
                ids = part.column(0).to_pylist()
                rows = [(ids[n], *m) for n, *m in templates.matches(part.column(1).to_pylist())]
                if rows:
                    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.float64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "license", "first_word", "n_words", "containment"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, license string, first_word int, n_words int, containment double"
    )

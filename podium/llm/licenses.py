"""Find license texts in documents by winnowed fingerprints and banded alignment.

Templates of license texts are cut into runs of three words, and the smallest hash of every two
consecutive runs goes into an inverted index.  Documents are winnowed alike, so any four words
that a document shares with a template give a common fingerprint.  For a notice of one sentence,
fingerprints that agree on where it would start form a candidate, which is aligned with the notice
inside a narrow band.  For a longer text, fingerprints join into equal passages, those that keep
their order form a chain, and only the few words between them are aligned, so parts count
together whatever stands between them.  The result tells how much of the template the document
has, and where.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from importlib.resources import files
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from podium.llm.corpus import read_table
from podium.llm.lines import aligned_blocks
from podium.llm.words import PLAIN_WORDS, Words, blocks, split_words

RUN_WORDS, WINDOW_RUNS = 3, 2
#: Words that may be missing or added between the document and the template.
BAND_WORDS = 8
#: Share of its words from which on a notice, and a longer text, is reported.
MIN_COVERAGE, MIN_QUOTED = 0.9, 0.25
#: Templates of more words are texts of which parts may be quoted.
NOTICE_WORDS = 20
#: Shorter parts that stand apart from the rest are more likely phrases than quotations.
PART_WORDS = 20

#: How notices name a license.
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License", "GNU AGPL v3", "AGPL v3 license",
                 "AGPLv3 license", "AGPL-3.0 license"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0",
                   "Apache 2.0 License", "Apache-2.0"),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License",
                     "Modified BSD License"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 license", "Creative Commons Zero"),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License v1.0",
                "Eclipse Public License, Version 1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License v2.0",
                "Eclipse Public License, Version 2.0"),
    "GPL": ("GNU General Public License", "GPL license", "GNU GPL"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2",
                "GNU General Public License v2.0", "GNU GPL v2", "GPL v2", "GPLv2 license"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3",
                "GNU General Public License v3.0", "GNU GPL v3", "GPL v3", "GPLv3 license"),
    "ISC": ("ISC License",),
    "LGPL": ("GNU Lesser General Public License", "LGPL license", "GNU LGPL"),
    "MIT": ("MIT License", "terms of the MIT License"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License v2.0",
                "Mozilla Public License, Version 2.0", "MPL 2.0"),
    "Unlicense": ("Unlicense license", "terms of the Unlicense"),
}
VERBS = ("licensed", "released", "distributed", "available", "published", "provided")
#: Names of licenses in the tags of source files.
TAGS = ("AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0",
        "CC-BY-SA-4.0", "CC0-1.0", "EPL-1.0", "EPL-2.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1",
        "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense")

#: Notices by which texts commonly state their license, and the permission texts of short licenses.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed "
        "to in writing, software distributed under the License is distributed on an \"AS IS\" "
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the "
        "License for the specific language governing permissions and limitations under the "
        "License."),
    "CC-BY-4.0": "licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version."),
    "GPL-2.0 header": (
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version."),
    "LGPL header": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version."),
    "AGPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version."),
    "AGPL-3.0 section 13": (
        "Notwithstanding any other provision of this License, if you modify the Program, your "
        "modified version must prominently offer all users interacting with it remotely through a "
        "computer network (if your version supports such interaction) an opportunity to receive "
        "the Corresponding Source of your version by providing access to the Corresponding Source "
        "from a network server at no charge, through some standard or customary means of "
        "facilitating copying of software."),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."),
    "EPL-2.0 header": (
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."),
    "MIT": "Released under the MIT License",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in "
        "all copies or substantial portions of the Software."),
}


def known_templates() -> list[tuple[str, str]]:
    """Names and texts of all templates: notices in their usual wordings, and whole licenses."""
    notices = [(name, f"{verb} under {the}{known}") for name, wordings in NAMES.items()
               for known in wordings for verb in VERBS for the in ("", "the ")]
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in TAGS]
    texts = [(f"{file.name.removesuffix('.txt')} text", file.read_text("utf-8"))
             for file in sorted((files("podium.llm") / "license_texts").iterdir(),
                                key=lambda file: file.name)]
    return [*TEMPLATES.items(), *notices, *tags, *texts]


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs that winnowing selects."""
    starts, runs = words.windows(RUN_WORDS)
    if len(runs) < WINDOW_RUNS:
        return starts, runs
    windows = np.lib.stride_tricks.sliding_window_view(runs, WINDOW_RUNS)
    chosen = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    # Windows that reach into the next text select more than needed, never less.
    return starts[chosen], runs[chosen]


def align(template: np.ndarray, text: np.ndarray, offset: int) -> tuple[int, int, int]:
    """Match a template to a text near ``offset``: (matched words, start, end) in the text.

    The template's word ``i`` may meet the text's words from ``offset + i - 8`` to
    ``offset + i + 8``.  Of all alignments in that band, the one with the most equal words
    counts, and of those the shortest stretch of text.
    """
    width = 2 * BAND_WORDS + 1
    # For each end within the band: matched words, and minus the length of text they span.
    best = [(0, 0)] * width
    for i, word in enumerate(template.tolist()):
        low = offset + i - BAND_WORDS
        new = []
        for j in range(width):
            # The same text position was one place further on in the band one word before.
            options = [best[j + 1] if j + 1 < width else (0, 0)]
            place = low + j
            if 0 <= place < len(text) and text[place] == word:
                matched, length = best[j]
                options.append((matched + 1, length - 1))
            if j:
                matched, length = new[j - 1]
                options.append((matched, length - 1 if matched else 0))
            new.append(max(options))
        best = new
    matched, length = max(best)
    last = max(j for j in range(width) if best[j] == (matched, length))
    end = min(offset + len(template) - BAND_WORDS + last, len(text))
    return matched, end + length, end


def likely_starts(hits: list[tuple[int, int]]) -> list[int]:
    """Where copies of a template seem to start, judged by a word that most copies have once."""
    counts = sorted((count, place) for place, count in Counter(place for _, place in hits).items())
    usual = counts[len(counts) // 2][0]
    anchor = min(place for count, place in counts if count == usual)
    return [at - place for at, place in hits if place == anchor]


def quotations(template: np.ndarray, text: np.ndarray, hits: list[tuple[int, int]], least: float
               ) -> list[tuple[int, int, int]]:
    """Where a text quotes a long template: (matched words, start, end), each of ``least`` words.

    ``hits`` are places in the text and in the template where a common fingerprint starts, in the
    order of the text.  The text is cut where copies seem to start.  The longest quotations of all
    pieces count, and what lies between them is searched in the same way, so a text with thousands of
    copies takes time in proportion to its length.  If no piece quotes enough, parts from several may.
    """

    def inside(low: int, high: int) -> tuple[int, int, list[tuple[int, int]]]:
        return low, high, hits[bisect_left(hits, (low,)):bisect_left(hits, (high - RUN_WORDS + 1,))]

    def best(low: int, high: int, own: list[tuple[int, int]]) -> tuple[int, int, int] | None:
        return best_quotation(template, text[:high], low, own, least)

    found, left = [], [(0, len(text), hits)]
    while left:
        low, high, own = left.pop()
        if not own:
            continue
        cuts = [low, *(start for start in likely_starts(own) if low < start < high), high]
        longest = [quotation for begin, end in pairwise(cuts)
                   if (quotation := best(*inside(begin, end)))] or [best(low, high, own)]
        if longest[0] is None:
            continue
        most = max(matched for matched, _, _ in longest)
        longest = [quotation for quotation in longest if quotation[0] == most]
        found += longest
        edges = [low, *(edge for _, *ends in longest for edge in ends), high]
        left += [inside(begin, end) for begin, end in zip(edges[::2], edges[1::2], strict=True)]
    return found


def best_quotation(template: np.ndarray, text: np.ndarray, begin: int, hits: list[tuple[int, int]],
                   least: float) -> tuple[int, int, int] | None:
    """The longest quotation of a template from the word ``begin`` on, or None if it is too short."""
    # Equal passages have a fingerprint in every two words, so too few hits cannot be enough;
    # half of the words may lie in shorter pieces.
    if 14 * len(hits) < least:
        return None
    chain = []
    for (one, two), (end, stop) in aligned_blocks(
            [(a, t, RUN_WORDS, (a, t), (a + RUN_WORDS, t + RUN_WORDS)) for a, t in hits]):
        # Up to the block before, or the start.
        low, bottom = chain[-1][2:4] if chain else (begin, 0)
        skip = max(low - one, bottom - two, 0)
        one, two = one + skip, two + skip
        if one >= end:
            continue
        while one > low and two > bottom and text[one - 1] == template[two - 1]:
            one, two = one - 1, two - 1
        while end < len(text) and stop < len(template) and text[end] == template[stop]:
            end, stop = end + 1, stop + 1
        chain.append((one, two, end, stop))
    parts: list[list[int]] = []
    for n, (one, two, end, stop) in enumerate(chain):
        words = end - one
        if n:
            _, _, low, bottom = chain[n - 1]
            if abs((one - low) - (two - bottom)) <= BAND_WORDS:
                if 0 < two - bottom <= 2 * BAND_WORDS:
                    words += align(template[bottom:two], text[low:one], 0)[0]
                parts[-1][0] += words
                parts[-1][2] = end
                continue
        parts.append([words, one, end])
    parts = [part for part in parts if part[0] >= PART_WORDS]
    matched = sum(part[0] for part in parts)
    return (matched, parts[0][1], parts[-1][2]) if parts and matched >= least else None


def _matches(templates: list[tuple[str, str]], min_coverage: float, min_quoted: float):
    names = [name for name, _ in templates]
    known = split_words(pa.array([text for _, text in templates], pa.string()), PLAIN_WORDS, lower=True)
    places, hashes = fingerprints(known)
    order = np.argsort(hashes, kind="stable")
    hashes, places = hashes[order], places[order]
    owners = np.searchsorted(known.first, places, side="right") - 1
    places = places - known.first[owners]

    sizes_known = known.counts()

    def common(words: Words) -> tuple[np.ndarray, ...]:
        """Text, template, and the places in both, of each common fingerprint."""
        at, found = fingerprints(words)
        low, high = np.searchsorted(hashes, found), np.searchsorted(hashes, found, side="right")
        sizes = high - low
        entry = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        at = np.repeat(at, sizes)
        text = np.searchsorted(words.first, at, side="right") - 1
        return text, owners[entry], at - words.first[text], places[entry]

    def candidates(text: np.ndarray, template: np.ndarray, start: np.ndarray
                   ) -> Iterator[tuple[int, int, int]]:
        """Text, template and the word of the text at which the template would start."""
        previous = (-1, -1, 0)
        for row in np.unique(np.stack([text, template, start], axis=1), axis=0).tolist():
            if row[:2] != list(previous[:2]) or row[2] - previous[2] > BAND_WORDS // 2:
                previous = tuple(row)
                yield previous

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = split_words(block["text"], PLAIN_WORDS, lower=True)
                found, notices, taken = {}, set(), set()

                def pair(text: int, template: int, words: Words = words) -> list[np.ndarray]:
                    return [w.hashes[w.first[n]:w.first[n + 1]]
                            for w, n in ((known, template), (words, text))]

                hits = np.stack(common(words))
                notice = sizes_known[hits[1]] <= NOTICE_WORDS
                text, template, at, place = hits[:, notice]
                for text, template, start in candidates(text, template, at - place):
                    wanted, own = pair(text, template)
                    matched, first, end = align(wanted, own, start)
                    if matched >= min_coverage * len(wanted):
                        notices.add((-matched, end - first, template, text, end))
                # "GNU Lesser General Public License, version 3" also has all words of shorter names.
                for matched, size, template, text, end in sorted(notices):
                    span = {(text, word) for word in range(end - size, end)}
                    if taken.isdisjoint(span):
                        taken |= span
                        found[text, template, end] = -matched, end - size
                hits = hits[:, ~notice]
                hits = hits[:, np.lexsort(hits[1::-1])]
                cuts = np.flatnonzero((np.diff(hits[:2], axis=1) != 0).any(axis=0)) + 1
                for group in np.split(hits, cuts, axis=1) if hits.size else []:
                    text, template = group[:2, 0].tolist()
                    least = min_quoted * sizes_known[template]
                    for matched, first, end in quotations(
                            *pair(text, template), list(zip(*group[2:].tolist(), strict=True)), least):
                        found[text, template, end] = matched, first
                rows = [(text, names[template], matched / (known.first[template + 1]
                                                           - known.first[template]), first, end)
                        for (text, template, end), (matched, first) in sorted(found.items())]
                text, name, coverage, first, end = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [block["doc_id"].take(pa.array(text, pa.int64())), pa.array(name, pa.string()),
                     pa.array(coverage, pa.float64()), pa.array(first, pa.int64()),
                     pa.array(end, pa.int64())],
                    ["doc_id", "license", "coverage", "first_word", "end_word"])

    return match


def find_licenses(docs: DataFrame, templates: Mapping[str, str] | None = None,
                  min_coverage: float = MIN_COVERAGE, min_quoted: float = MIN_QUOTED) -> DataFrame:
    """License texts in documents: (doc_id, license, coverage, first_word, end_word).

    One row per place where a document has enough of a template's words in order: a share of
    ``min_coverage`` of a notice of up to 20 words, and of ``min_quoted`` of a longer text, whose
    parts may stand apart.  ``first_word`` and ``end_word`` bound the match among the document's words (runs of
    letters and digits, compared in lower case).  A document may match several templates, as
    licenses share passages, but of notices that overlap only the longest counts.  One
    whose text is null or empty matches none.  ``templates`` maps names to texts of at
    least four words; shorter ones may be missed.  Every task holds all templates.
    """
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("license", T.StringType()),
        T.StructField("coverage", T.DoubleType()), T.StructField("first_word", T.LongType()),
        T.StructField("end_word", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(
        _matches(known_templates() if templates is None else list(templates.items()), min_coverage, min_quoted),
        schema)


def run_license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """License texts in all documents: (doc_id, license, coverage, first_word, end_word)."""
    return find_licenses(read_table(spark, source_dir, "documents"))

"""Find licence notices in texts.

Each notice is a template: its words, and key phrases in it that must stand as
they are, though not at a fixed distance.  An index lists the places of all words
of a notice.  A text looks up those of its words that are the rarest among all
documents.  Where several of them stand as far apart as in the notice, it could
lie there, and its key phrases are compared word by word.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Rarest words of a notice that a text looks up, and how many must agree on its
#: place; a shorter phrase needs all of its words.
LOOKED_UP, AGREEING = 12, 3
#: Words that can stand between phrases, or be missing or added before the first.
APART = 16
LOWER = {upper: upper + 32 for upper in range(65, 91)}


@dataclass(frozen=True)
class Notice:
    """A licence notice; ``phrase`` stands somewhere in ``text``.

    The phrases in ``later`` follow it, each up to APART words after the last.
    """

    label: str
    phrase: str
    text: str
    later: tuple[str, ...] = ()


#: Names of licences, each a phrase by itself.
NAMES = (
    Notice("mit", "mit license", "mit license"),
    Notice("apache", "apache license", "apache license"),
    Notice("gpl", "general public license", "general public license"),
)
#: Phrases that tell a licence by themselves, each with the sentence around it.
NOTICES = (
    Notice("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    Notice("gpl-3.0", "general public license version 3", "licensed under the gnu general public license version 3"),
    Notice("gpl-2.0", "general public license version 2", "licensed under the gnu general public license version 2"),
    Notice("lgpl", "lesser general public license", "under the terms of the gnu lesser general public license"),
    Notice("agpl", "affero general public license", "under the terms of the gnu affero general public license"),
    Notice("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    Notice("cc-by", "creative commons attribution", "licensed under a creative commons attribution"),
)

_GPL = """
this program is free software you can redistribute it and or modify it under the terms of the gnu general public
license as published by the free software foundation either version {} of the license or at your option any later
version this program is distributed in the hope that it will be useful but without any warranty without even the
implied warranty of merchantability or fitness for a particular purpose see the gnu general public license for more
details
"""
_APACHE = """
licensed under the apache license version 2 0 the license you may not use this file except in compliance with the
license you may obtain a copy of the license at http www apache org licenses license 2 0 unless required by applicable
law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties
or conditions of any kind either express or implied see the license for the specific language governing permissions and
limitations under the license
"""
_MIT = """
permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files the software to deal in the software without restriction including without limitation the rights to
use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the
software is furnished to do so subject to the following conditions the above copyright notice and this permission notice
shall be included in all copies or substantial portions of the software the software is provided as is without warranty
of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular
purpose and noninfringement in no event shall the authors or copyright holders be liable for any claim damages or other
liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or
the use or other dealings in the software
"""
_BSD = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following
conditions are met 1 redistributions of source code must retain the above copyright notice this list of conditions and
the following disclaimer 2 redistributions in binary form must reproduce the above copyright notice this list of
conditions and the following disclaimer in the documentation and or other materials provided with the distribution
"""
_ISC = """
permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
provided that the above copyright notice and this permission notice appear in all copies
"""
#: Whole notices, as they stand in files.
FULL_NOTICES = (
    Notice("gpl-3.0", "gnu general public license as published by", _GPL.format(3), ("version 3",)),
    Notice("gpl-2.0", "gnu general public license as published by", _GPL.format(2), ("version 2",)),
    Notice("apache-2.0", "under the apache license version 2 0", _APACHE, ("in compliance with the license",)),
    Notice("mit-text", "deal in the software without restriction", _MIT),
    Notice("bsd", "source and binary forms with or without modification", _BSD),
    Notice("isc", "copy modify and or distribute this software", _ISC),
)


def words_of(text: str) -> list[str]:
    """Runs of letters and digits; A-Z count as a-z."""
    return WORD.findall(text.translate(LOWER))


def inverse_document_frequency(documents: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """log(documents / documents with the word), over all documents."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            counts[""] += len(batch)
            for text in batch["text"]:
                counts.update(vocabulary.intersection(words_of(text)))
        yield pd.DataFrame(list(counts.items()), columns=["word", "n"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = documents.select(text.alias("text")).mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n"))
    counts = dict(map(tuple, counted.collect()))  # a row for each word of the vocabulary
    return {word: math.log((counts.get("", 0) + 1) / (counts.get(word, 0) + 1)) for word in vocabulary}


def _find(words: list[str], phrase: list[str], places: Iterable[int]) -> int:
    """The first of the places where the phrase stands, or -1."""
    return next((i for i in places if i >= 0 and words[i : i + len(phrase)] == phrase), -1)


class Template:
    """A notice cut into words, with the places of each, the rarest word first."""

    def __init__(self, notice: Notice, idf: dict[str, float]) -> None:
        self.label, self.text = notice.label, notice.text.split()
        self.phrases = [phrase.split() for phrase in (notice.phrase, *notice.later)]
        self.offsets: list[int] = []
        for phrase in self.phrases:
            self.offsets.append(_find(self.text, phrase, range(self.offsets[-1] + 1 if self.offsets else 0, len(self.text))))
        self.index = defaultdict(list)
        for word, offset in sorted(zip(self.text, range(len(self.text)), strict=True), key=lambda p: (-idf.get(p[0], 0.0), p)):
            self.index[word].append(offset)
        self.needed = {word for phrase in self.phrases for word in phrase}
        self.agreeing = min(AGREEING, len(set(self.phrases[0])))

    def looked_up(self, present: set[str]) -> list[str]:
        """The rarest words of the notice among those in a text; none if a key phrase can't be there."""
        return list(islice(filter(present.__contains__, self.index), LOOKED_UP)) if self.needed <= present else []

    def likely(self, looked_up: list[str], postings: dict[str, list[int]]) -> list[int]:
        """Where the first phrase would stand, as enough of the words agree."""
        votes: Counter[int] = Counter()
        for word in looked_up:
            votes.update({i - offset for i in postings[word] for offset in self.index[word]})
        return [start + self.offsets[0] for start, n in votes.items() if n >= self.agreeing]

    def places(self, words: list[str], at: int) -> tuple[int, ...]:
        """Where the phrases stand if the first one is near ``at``; () if one is missing."""
        nearest = (at + sign * away for away in range(APART + 1) for sign in (1, -1))
        found = [_find(words, self.phrases[0], nearest)]
        for before, phrase in pairwise(self.phrases):
            if found[-1] >= 0:
                after = found[-1] + len(before)
                found.append(_find(words, phrase, range(after, after + APART + 1)))
        return tuple(found) if found[-1] >= 0 else ()

    def agreement(self, words: list[str], places: tuple[int, ...]) -> float:
        """The share of the notice's words that stand at their places, counted from the last phrase before."""
        same = 0
        for i, word in enumerate(self.text):
            k = max((k for k, offset in enumerate(self.offsets) if offset <= i), default=0)
            at = places[k] - self.offsets[k] + i
            same += 0 <= at < len(words) and words[at] == word
        return same / len(self.text)


def _scan(templates: list[Template]) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    vocabulary = {word for template in templates for word in template.index}

    def places(words: list[str]) -> list[tuple[str, int, float]]:
        present = vocabulary.intersection(words)
        possible = [(template, rare) for template in templates if (rare := template.looked_up(present))]
        if not possible:
            return []
        postings: dict[str, list[int]] = {word: [] for _, rare in possible for word in rare}
        for i, word in enumerate(words):
            if word in postings:
                postings[word].append(i)
        found = []
        for template, rare in possible:
            for stand in {template.places(words, at) for at in template.likely(rare, postings)} - {()}:
                found.append((template.label, stand[0], template.agreement(words, stand)))
        return sorted(found, key=lambda p: (p[1], p[0]))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in (batch.iloc[at : at + 256] for at in range(0, len(batch), 256)):
                words = [words_of(text) for text in part["text"]]
                found = [[dict(zip(("label", "word", "score"), p, strict=True)) for p in places(w)] for w in words]
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_words": [len(w) for w in words], "places": found})

    return run


def find_licenses(documents: DataFrame, notices: tuple[Notice, ...] = NAMES + NOTICES + FULL_NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places``: label, word and score of each notice.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``word`` is the index of the first key phrase's first word; ``score`` is the
    share of the notice's words that stand where they should, 1 for all.  How
    rare a word is comes from all documents.  NULL counts as an empty text, and
    repeated rows each have their result.
    """
    idf = inverse_document_frequency(documents, {word for notice in notices for word in notice.text.split()})
    templates = [Template(notice, idf) for notice in notices]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    return texts.mapInPandas(_scan(templates), "doc_id long, n_words long, places array<struct<label:string,word:long,score:double>>")

"""Score texts for toxicity, disguised words included.

Disguised words are restored first, as by a noisy channel: digits, symbols,
separators and repeated letters each stand for some plain letters or none, and
the likeliest reading under a character model of the corpus wins.  Words that
were run together, as in text spelled out letter by letter, are then split by
how frequent words are.  The score rests on word beginnings that labelled
examples have shown to be toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.bloom import with_possible
from hourglass.llm.hashing import utf8
from hourglass.llm.near_duplicates import near_duplicates
from hourglass.llm.storage import stored, written

#: Labels of so many documents are sent to every executor; more are joined by
#: shuffling.
MAX_BROADCAST_ROWS = 1 << 20
#: Beginnings that a task counts before it hands their numbers on.
COUNTED_BEGINNINGS = 1 << 17
BEGINNINGS = (4, 5, 6)
#: Runs of Thai, Lao, Burmese, Khmer, Japanese and Chinese, written without
#: spaces, and how many characters of them count at a time.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]+")
CHARACTERS = (1, 2, 3, 4)
#: Letters that digits and symbols stand for in disguised words.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
FIRST_LETTER = str.maketrans({symbol: letters[0] for symbol, letters in STANDS_FOR.items()})
SEPARATORS = ".-_*~'"
EDGES = "$%&*#!?.,;:\"'()[]{}<>~^+=/\\|`_-"
#: What a word's edges can lose without losing a letter.
PUNCTUATION = "".join(x for x in EDGES if x not in STANDS_FOR)
#: Single letters, or what stands for them, with a separator after each.
SPACED = re.compile(r"(?<![^\W_])(?<![^\W_]')(?:(?:[^\W_]|[@$!|+])[ .*_-]){2,}(?:[^\W_]|[@$!|+](?!\S))(?![^\W_])")
#: How such letters end.  Most texts have nothing like it, which is found out sooner.
SPACED_END = re.compile(r"[ .*_-](?:[^\W_]|[@$!|+])[ .*_-](?:[^\W_]|[@$!|+])(?![^\W_])")
REPEATED = re.compile(r"(.)\1\1")
LETTERS = re.compile(r"[^\W\d_]+")
#: Costs, as negative logarithms, of a stand-in, a separator and a repetition.
STAND_IN, SEPARATOR, REPETITION = 1.5, 0.5, 0.5
#: Longer disguises are decoded all the same, but not remembered.
REMEMBERED_CHARS = 48
REMEMBERED_READINGS = 20_000

#: Words known to the splitter, the most frequent ones of the examples.  A rarer
#: word that was spelled out may be split in the wrong places.
KNOWN_WORDS = 50_000
LONGEST_WORD = 24
#: Cost of a word that isn't known, and of each of its letters.
UNKNOWN_WORD, UNKNOWN_LETTER = 12.0, 2.5

#: Classes of the character model: 0 no letter, 1-26 a-z, 27 other letters.
CLASSES = 28
CLASS_OF = np.zeros(256, dtype=np.int64)
CLASS_OF[65:91] = CLASS_OF[97:123] = np.arange(1, 27)
CLASS_OF[128:] = 27


#: A letter and the reading before it, or nothing.
Reading = tuple


def _texts(column: pa.Array) -> Iterator[str]:
    """The column's values, of which only a few are Python objects at a time."""
    for at in range(0, len(column), 256):
        yield from column.slice(at, 256).to_pylist()


def character_model(documents: DataFrame) -> np.ndarray:
    """Negative log chance of a letter after two others, over all documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(CLASSES**3, dtype=np.int64)
            data, _ = utf8(batch.column(0))
            for at in range(0, len(data), 1 << 20):
                kind = CLASS_OF[data[at : at + (1 << 20) + 2]]
                counts += np.bincount((kind[:-2] * CLASSES + kind[1:-1]) * CLASSES + kind[2:], minlength=CLASSES**3)
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["letters", "n"])

    counted = documents.select("text").mapInArrow(run, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n"))
    counts = np.ones(CLASSES**3)
    for letters, n in counted.collect():  # one row for each three classes at most
        counts[letters] += n
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def restorer(model: np.ndarray) -> Callable[[str], set[str]]:
    """The likeliest plain words for a disguised one, by Viterbi decoding.

    Symbols at an edge may be letters or punctuation.  A reading without them
    is shorter and so nearly always likelier; the best reading is therefore
    kept for each edge with and without a letter from its symbols.
    """
    cost = model.tolist()

    def kind(letter: str) -> int:
        return ord(letter) - 96 if "a" <= letter <= "z" else 27

    def spelled(read: Reading) -> str:
        letters = []
        while read:
            letter, read = read
            letters.append(letter)
        return "".join(reversed(letters))

    def restore(word: str) -> set[str]:
        start, end = len(word) - len(word.lstrip(EDGES)), len(word.rstrip(EDGES))
        # Best way to each pair of last letters, and to the edges (1 and 2)
        # that gave letters: its cost and its reading, last letter first.
        paths: dict[tuple[int, int, int], tuple[float, Reading]] = {(0, 0, 0): (0.0, ())}
        last = ""
        for at, letter in enumerate(word):
            edge = 1 if at < start else 2 if at >= end else 0
            further: dict[tuple[int, int, int], tuple[float, Reading]] = {}

            def offer(state: tuple[int, int, int], total: float, read: Reading, further: dict = further) -> None:
                if state not in further or total < further[state][0]:
                    further[state] = (total, read)

            readings = [(x, STAND_IN) for x in STANDS_FOR.get(letter, "")] or ([(letter, 0.0)] if letter.isalpha() else [])
            for (a, b, edges), (total, read) in paths.items():
                for x, extra in readings:
                    offer((b, kind(x), edges | edge), total + extra + cost[a][b][kind(x)], (x, read))
                if letter == last:
                    offer((a, b, edges), total + REPETITION, read)
                elif edge or letter in SEPARATORS or not readings:
                    offer((a, b, edges), total + SEPARATOR, read)
            paths, last = further, letter
        best: dict[int, tuple[float, Reading]] = {}
        for (a, b, edges), (total, read) in paths.items():
            if edges not in best or total + cost[a][b][0] < best[edges][0]:
                best[edges] = (total + cost[a][b][0], read)
        return {spelled(read) for _, read in best.values()}

    return restore


def word_costs(texts: DataFrame) -> dict[str, float]:
    """Negative log chance of the most frequent words in ``texts``."""
    words = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where(f"length(word) between 1 and {LONGEST_WORD}")
    counts = words.groupBy("word").agg(F.count("*").alias("n")).where("n > 1").orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).collect()
    total = sum(r.n for r in counts)
    return {r.word: math.log(total / r.n) for r in counts}


def splitter(costs: dict[str, float]) -> Callable[[str], list[str]]:
    """The likeliest words that letters without spaces consist of."""

    def split(letters: str) -> list[str]:
        # Best way to each place: its cost and where its last word begins.
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            ways = ((best[at][0] + costs.get(letters[at:end], UNKNOWN_WORD + UNKNOWN_LETTER * (end - at)), at) for at in range(max(0, end - LONGEST_WORD), end))
            best.append(min(ways))
        words, end = [], len(letters)
        while end:
            words.append(letters[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    return split


def reader(model: np.ndarray, costs: dict[str, float]) -> Callable[[str], set[str]]:
    """The words that a disguise may hide: each reading whole, and split."""
    restore, split = restorer(model), splitter(costs)

    def read(disguise: str) -> set[str]:
        # The second way keeps double letters, which may be where words meet.
        found = restore(disguise) | {"".join(LETTERS.findall(disguise.translate(FIRST_LETTER)))}
        return found.union(*(split(x) for x in found if x not in costs))

    remembered = lru_cache(maxsize=REMEMBERED_READINGS)(read)
    return lambda disguise: (remembered if len(disguise) <= REMEMBERED_CHARS else read)(disguise)


def plain_words(text: str, read: Callable[[str], set[str]]) -> set[str]:
    """The text's distinct words in lower case, disguised ones restored."""
    text = text.lower()
    spelled = SPACED.findall(text) if SPACED_END.search(text) else []
    tokens = set((SPACED.sub(" ", text) if spelled else text).split())
    words = {token for token in tokens if token.isalpha()}
    for token in words.copy():
        if len(token) > 4 and REPEATED.search(token):
            words.update(read(token))
    for token in tokens - words:
        core, whole = token.strip(EDGES), token.strip(PUNCTUATION)
        if core.isalpha():
            words.add(core)
            disguised = whole != core or (len(core) > 4 and REPEATED.search(core))
        else:
            words.update(LETTERS.findall(core))
            disguised = core and not core.isdigit()
        if disguised:
            words.update(read(whole))
    for spaced in spelled:
        if LETTERS.search(spaced):
            words.update(read(re.sub(r"[ .*_-]", "", spaced)))
    return words


def features(text: str, read: Callable[[str], set[str]]) -> set[str]:
    """What the classifier looks at: beginnings of words, and short words whole.

    Where words aren't set apart by spaces, every few characters count.
    """
    runs = set() if text.isascii() else set(UNSPACED.findall(text))
    words = plain_words(UNSPACED.sub(" ", text) if runs else text, read)
    found = {word[:n] for n in BEGINNINGS for word in words} - {""}
    found.update(run[at : at + n] for run in runs for n in CHARACTERS for at in range(len(run) - n + 1))
    return found


def fit(examples: DataFrame, model: np.ndarray, costs: dict[str, float]) -> dict[str, float]:
    """Chance that a document with such a beginning is toxic; "" for none.

    ``examples`` holds ``text`` and ``toxic``, for any number of rows without
    near-duplicates.  A beginning counts if its share of toxic examples is too
    high for chance, even for the luckiest of all beginnings.
    """

    def counted_rows(counts: dict[bool, Counter]) -> pa.RecordBatch:
        names = list(counts[True].keys() | counts[False].keys())
        columns = [pa.array(names, pa.string()), *(pa.array([counts[x][n] for n in names], pa.int64()) for x in (True, False))]
        return pa.RecordBatch.from_arrays(columns, ["beginning", "toxic", "clean"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, counts = reader(model, costs), {True: Counter(), False: Counter()}
        for batch in batches:
            for text, toxic in zip(_texts(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                counts[bool(toxic)].update(features(text, read) | {""})
                if len(counts[True]) + len(counts[False]) >= COUNTED_BEGINNINGS:
                    yield counted_rows(counts)
                    counts = {True: Counter(), False: Counter()}
        yield counted_rows(counts)

    counted = examples.mapInArrow(run, "beginning string, toxic long, clean long").groupBy("beginning")
    counted = stored(counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    luck = math.log(counted.count() + 1) + 1
    found = {r[0]: (r[1], r[2]) for r in counted.where("beginning = '' or (toxic >= 3 and toxic >= 2 * clean)").collect()}
    all_toxic, all_clean = found.pop("", (0, 0))
    chances = {}
    for name, (toxic, clean) in found.items():
        share, usual = toxic / (toxic + clean), all_toxic / (all_toxic + all_clean)
        gain = toxic * math.log(share / usual) + (clean * math.log((1 - share) / (1 - usual)) if clean else 0)
        if share > usual and gain > luck:
            chances[name] = (toxic + 0.5) / (toxic + clean + 1)
    # What texts without a telling word are left with; few of them are toxic.
    chances[""] = 0.1 * (all_toxic + 0.5) / (all_toxic + all_clean + 1)
    return chances


def _without_copies(examples: DataFrame) -> DataFrame:
    """The examples, of near-duplicates one.  Only texts that may be copies are shuffled."""
    copies = near_duplicates(examples).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("not kept")
    copies = written(copies.select("doc_id"))
    examples = with_possible(examples, "doc_id", copies)
    possible = examples.where("possible").join(copies, "doc_id", "left_anti")
    return examples.where("not possible").union(possible.select(examples.columns)).drop("possible")


def toxicity_score(documents: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A function that gives a text's toxicity score, from 0 to 1.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``toxic`` (0 or 1) for some of them; other columns are ignored.  The
    character model covers all documents; the classifier learns from all
    labelled ones, of near-duplicates from one.  NULL and empty texts, and all
    texts if there are no toxic examples, get the score of texts without
    findings.  Repeated rows each get their score.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    model = character_model(texts)
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # Documents are read anew at each use of the examples, unless the join must shuffle them.
    if known.count() <= MAX_BROADCAST_ROWS:
        examples = texts.join(F.broadcast(known), "doc_id")
    else:
        possible = with_possible(texts, "doc_id", known.select("doc_id")).where("possible")
        examples = written(possible.select("doc_id", "text").join(known, "doc_id"))
    examples = _without_copies(examples)
    costs = word_costs(examples)
    chances = fit(examples.select("text", "toxic"), model, costs)
    none = math.log1p(-chances.pop(""))
    weights = {name: math.log1p(-chance) for name, chance in chances.items()}

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read = reader(model, costs)
        for batch in batches:
            found = (features(text, read) & weights.keys() for text in _texts(batch))
            yield pa.array([-math.expm1(none + sum(weights[x] for x in f)) for f in found], pa.float64())

    return lambda text: score(F.coalesce(text.cast("string"), F.lit("")))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` for every document, by ``toxicity_score``."""
    score = toxicity_score(documents, labels)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), score(F.col("text")).alias("score"))

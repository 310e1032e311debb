"""Jobs on documents against plain Python, over small rows made up here."""

import os
import random
import re
from pathlib import Path

import pytest
import tiktoken

from hourglass.llm import byte_bpe, license_scan, personal_data, secret_scan, toxicity
from hourglass.llm.decontamination import find_benchmark_items
from hourglass.llm.near_duplicates import near_duplicates
from hourglass.llm.repeated_passages import remove_repeated_passages
from hourglass.llm.storage import written

WORDS = [f"w{i}" for i in range(400)]
PASSAGE = " ".join(WORDS[:40])
TEXTS = {
    1: PASSAGE,
    2: PASSAGE.upper(),
    3: PASSAGE.replace("w39", "other"),
    4: None,
    5: "",
    6: "two words",
    7: "two  words",
    8: " ".join(WORDS),
    9: " ".join(reversed(WORDS)),
    10: "é" * 300 + " tail",
    11: "é" * 300 + " other tail",
    12: " \n\t",
}


@pytest.fixture(scope="module")
def documents(spark):
    # Columns that clash with names the operators use inside.
    rows = [(i, text, "x", 0) for i, text in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n long")


def test_near_duplicates_are_linked_on_full_sets(documents):
    sets = {}
    for i, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    expected = {}
    for i, own in sets.items():
        linked = [j for j, other in sets.items() if own and 100 * len(own & other) >= 80 * len(own | other)]
        expected[i] = (len(own), min([i, *linked]))
    rows = near_duplicates(documents, words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_texts_without_near_copies_are_not_shuffled(spark):
    # 500 unlike texts of 13,000 characters, made up for the test; one of them has a near copy.
    text = "concat_ws(' ', transform(sequence(1, 200), i -> sha2(concat(id, ' ', i), 256)))"
    texts = spark.range(500).selectExpr("id as doc_id", f"{text} as text")
    texts = written(texts.union(texts.where("doc_id = 7").selectExpr("1000 as doc_id", "concat(text, ' more') as text")))
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def shuffled():
        return {f: f.stat().st_size for folder in folders for f in Path(str(folder)).rglob("shuffle_*.data")}

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        earlier = shuffled()
        copies = near_duplicates(texts).where("not kept").collect()
        n_bytes = sum(size for f, size in shuffled().items() if f not in earlier)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert [(r.doc_id, r.component_id) for r in copies] == [(1000, 7)]
    assert 0 < n_bytes < 500 * 13_000 / 4


def test_large_groups_are_whole_and_exact(spark, monkeypatch):
    monkeypatch.setattr("hourglass.llm.near_duplicates.BLOCK", 4)
    draw = random.Random(3)
    texts = []
    for family in range(3):
        words = [f"f{family}x{k}" for k in range(60)]
        for _ in range(60):  # each differs from one before it, so that some are similar through others only
            words = list(words)
            words[draw.randrange(20, 60)] = f"n{draw.randrange(10**6)}"
            texts.append(" ".join(words))
    sets = [{tuple(t.split()[k : k + 2]) for k in range(59)} for t in texts]
    component = list(range(len(texts)))
    for i, own in enumerate(sets):
        for j in range(i):
            if 100 * len(own & sets[j]) >= 80 * len(own | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(documents, words=2).collect()} == dict(enumerate(component))


@pytest.mark.parametrize("length", [64, 400])
def test_repeated_windows_are_cut(documents, length):
    data = {i: (text or "").encode() for i, text in TEXTS.items()}
    windows = [(d[k : k + length], i, k) for i, d in data.items() for k in range(len(d) - length + 1)]
    counts = {}
    for window, _, _ in windows:
        counts[window] = counts.get(window, 0) + 1
    cut = {i: set() for i in data}
    for window, i, k in windows:
        if counts[window] > 1:
            cut[i].update(range(k, k + length))
    rows = remove_repeated_passages(documents, length).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == {i: bytes(b for k, b in enumerate(d) if k not in cut[i]) for i, d in data.items()}


def test_texts_survive_encoding_and_decoding(spark, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CHUNK_CHARS", 64)
    monkeypatch.setattr(byte_bpe, "OVERLAP_CHARS", 16)
    vocabulary = byte_bpe.load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = [None, "", "short", "it's   <|endoftext|>\n\n  here", PASSAGE, PASSAGE, "x" * 500, "　 \x1c漢字 " * 50]
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(4, PASSAGE)], "doc_id long, text string")
    rows = byte_bpe.decode(byte_bpe.encode(documents, vocabulary), vocabulary).collect()
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe._ranks(vocabulary.value), special_tokens={})
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.ids, bytes(row.data)) == (plain.encode_ordinary(text), text.encode())


def test_personal_data_is_confirmed_and_masked(spark):
    # Made-up data; the card number is a public test number.
    text = "mail a.b@c.de, x@y 10.0.0.1 and 999.1.1.1, card 4111 1111 1111 1111 or 4111 1111 1111 1112, +49 (30) 1234567"
    documents = spark.createDataFrame([(1, text, "s"), (2, None, "s"), (3, "é" + text, "s")], "doc_id long, text string, spans string")
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.spans] for r in personal_data.find_personal_data(documents).where("doc_id < 3").collect()}
    assert found == {1: [("email", "a.b@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567")], 2: []}
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents).collect()}
    assert masked[2] is None
    assert masked[3] == "émail <email>, x@y <ip> and 999.1.1.1, card <card> or 4111 1111 1111 1112, <phone>"


def test_account_numbers_need_their_checksum(spark):
    # A public sample number and one with a digit changed.
    texts = ["iban DE89 3704 0044 0532 0130 00.", "iban DE89 3704 0044 0532 0130 01."]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.find_personal_data(documents).orderBy("doc_id").collect()
    assert [[s.kind for s in r.spans if s.kind == "iban"] for r in rows] == [["iban"], []]


def test_many_matches_keep_their_offsets(spark):
    text = " ".join(f"u{i}@h{i}.org" for i in range(700))
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_data.find_personal_data(documents).first().spans
    assert [text[s.start : s.end] for s in spans] == text.split()


def test_encoded_secrets_need_a_sound_structure():
    # A signed-token header and a key made up for the test.
    signed = "eyJhbGciOiJIUzI1NiJ9.e30.c2lnbmF0dXJl"
    key = secret_scan.base64.b64encode(bytes([0x30, 0x28, 0x02, 0x01, 0x00, 0x04, 0x23]) + bytes(range(35))).decode()
    assert [s[0] for s in secret_scan.find_secrets_in(f"{signed} {key}")] == ["token", "key"]
    assert secret_scan.find_secrets_in("eyJub3RoaW5nIjoxfQ.e30.x " + "Z" * 60) == []
    assert secret_scan.find_secrets_in('API_KEY = "made-up-value-1"') == [("assign", 0, 26)]


def test_secrets_in_very_long_runs(spark):
    # A signed-token header made up for the test, after a megabyte of what looks like its beginning.
    signed = "eyJhbGciOiJIUzI1NiJ9.e30.c2lnbmF0dXJl"
    long = "eyJ" * 350_000
    documents = spark.createDataFrame([(1, f"{long} {signed}"), (2, long + ".a"), (3, f"a.{signed}")], "doc_id long, text string")
    rows = {r.doc_id: [tuple(s) for s in r.spans if s.kind == "token"] for r in secret_scan.find_secrets(documents).collect()}
    assert rows == {1: [("token", len(long) + 1, len(long) + 1 + len(signed))], 2: [], 3: [("token", 2, 2 + len(signed))]}


def test_masking_leaves_other_columns_alone(spark):
    documents = spark.createDataFrame([(1, "write to a@b.org", "mine"), (2, None, None)], "doc_id long, text string, spans string")
    assert [tuple(r) for r in personal_data.mask_personal_data(documents).collect()] == [(1, "write to <email>", "mine"), (2, None, None)]


def test_licences_are_found_by_place(spark):
    texts = ["Released under the MIT License.", None, "mit licensed", "GNU Lesser General Public License, general public license"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: [(p.label, p.word) for p in r.places] for r in license_scan.find_licenses(documents).collect()}
    assert rows == {0: [("mit", 3)], 1: [], 2: [], 3: [("lgpl", 1), ("gpl", 2), ("gpl", 5)]}


def test_notices_with_phrases_apart_are_found(spark):
    header = """
    # This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    # Public License as published by the Free Software Foundation, either version {} of the License, or (at your
    # option) any later version."""
    texts = [header.format(3), header.format(2), header.format(3).replace("GNU General", "GNU Lesser General"), "GNU General Public License as published by X"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: {p.label for p in r.places} for r in license_scan.find_licenses(documents).collect()}
    assert rows == {0: {"gpl", "gpl-3.0"}, 1: {"gpl", "gpl-2.0"}, 2: {"gpl", "lgpl"}, 3: {"gpl"}}


def test_altered_notices_are_found_by_their_rare_words(spark):
    notice = license_scan._MIT.split()
    texts = [
        " ".join(["We", "grant", "you", "for", "nothing", *notice[8:]]),  # another beginning
        " ".join([*notice[:20], "the", "(so", "called)", *notice[20:]]),
        " ".join(notice).replace("deal in the software without restriction", "read it"),
        " ".join(sorted(notice)),
    ]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = license_scan.find_licenses(documents).orderBy("doc_id").collect()
    assert [[p.label for p in r.places] for r in rows] == [["mit-text"], ["mit-text"], [], []]
    assert 0.5 < rows[0].places[0].score < 1


def test_whole_notices_agree_with_themselves():
    everything = license_scan.NAMES + license_scan.NOTICES + license_scan.FULL_NOTICES
    for notice in everything:
        template = license_scan.Template(notice, dict.fromkeys(notice.phrase.split(), 1.0))
        words = ["x", *template.text]
        assert template.agreement(words, template.places(words, template.offsets[0] + 1)) == 1, notice.label


def test_short_items_are_found_in_long_documents(spark):
    benchmark = spark.createDataFrame([(1, " ".join(WORDS[100:130])), (2, "too short"), (3, None), (4, " ".join(WORDS[50:60])), (5, "W7!")], "item_id long, text string")
    near = " ".join(WORDS[:52] + ["x"] + WORDS[53:100])
    rows = [(1, " ".join(WORDS)), (2, near), (3, None), (4, "too short"), (1, " ".join(WORDS))]
    found = find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.containment) for r in found} == {(1, 1, 1.0), (1, 4, 1.0), (1, 5, 1.0), (2, 5, 1.0), (4, 2, 1.0)}


def test_disguised_words_count_as_toxic(spark):
    # Made-up labels: texts with one word are toxic.
    plain = [(i, f"a{i}b common text number {WORDS[i]} x{i}y", 0) for i in range(60)]
    toxic = [(100 + i, f"q{i}z you blockhead {WORDS[i + 60]} v{i}w", 1) for i in range(30)]
    labels = spark.createDataFrame([(i, x) for i, _, x in plain + toxic], "doc_id long, toxic int")
    unseen = [(500, "such a bl0ckhe4d"), (501, "such a day"), (502, None), (503, "b l o c k h e a d")]
    documents = spark.createDataFrame([(i, t) for i, t, _ in plain + toxic] + unseen, "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, labels).collect()}
    assert score[500] > 0.5 and score[503] > 0.5 and score[501] < 0.3 and score[502] < 0.3
    assert all((score[i] > 0.5) == bool(x) for i, _, x in plain + toxic)


def _scores(spark, word, unseen):
    """Scores of unseen texts after made-up labels by which ``word`` is toxic."""
    plain = [(i, f"a{i}b you have such a common text number {WORDS[i]} x{i}y", 0) for i in range(60)]
    toxic = [(100 + i, f"q{i}z you {word} {WORDS[i + 60]} v{i}w", 1) for i in range(30)]
    labels = spark.createDataFrame([(i, x) for i, _, x in plain + toxic], "doc_id long, toxic int")
    rows = [(i, t) for i, t, _ in plain + toxic] + [(500 + i, t) for i, t in enumerate(unseen)]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    score = {r.doc_id: r.score for r in scored.where("doc_id >= 500").collect()}
    return [score[500 + i] for i in range(len(unseen))]


def test_every_labelled_document_counts(spark):
    # Made-up labels.  Without a telling word a text's score is a tenth of the share of toxic ones.
    n_toxic, n = 40, 21_000
    labels = spark.range(n).selectExpr("id as doc_id", f"cast(id < {n_toxic} as int) as toxic")
    documents = spark.range(n + 1).selectExpr("id as doc_id", f"if(id < {n}, concat(id, ' ', id + 1), 'day') as text")
    (score,) = toxicity.score_toxicity(documents, labels).where(f"doc_id = {n}").collect()
    assert score.score == pytest.approx(0.1 * (n_toxic + 0.5) / (n + 1), rel=1e-9)


def test_many_labels_give_the_same_scores(spark, monkeypatch):
    unseen = ["you stupid", "such a day"]
    scores = _scores(spark, "stupid", unseen)
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_ROWS", 0)
    assert _scores(spark, "stupid", unseen) == scores


def test_symbols_at_the_edges_of_words_can_be_letters(spark):
    # Disguises made up for the test.
    disguised = ["such a $tupid+", "you !$tupid!", "($tup1d)", "$$tupid, you", "stupid!"]
    scores = _scores(spark, "stupid", [*disguised, "such a $5 day!", "$$$ !!! +"])
    assert [score > 0.5 for score in scores] == [True] * len(disguised) + [False] * 2


def test_words_spelled_out_are_split(spark):
    # Spelled-out texts made up for the test; the third is over 200 characters long.
    spaced = ["such a b l o c k h e a d", "y o u b l o c k h e a d.", " ".join("youhavesuchacommontextnumber" * 4 + "blockhead"), "y 0 u b 1 o c k h e 4 d !"]
    joined = "_".join(["you", "have", "such"] * 5 + ["bl0ckh3ad"])
    scores = _scores(spark, "blockhead", [*spaced, joined, " ".join("youhavesuchacommontext"), "1 2 3 4 5 6 7"])
    assert [score > 0.5 for score in scores] == [True] * 5 + [False] * 2


def test_short_and_unspaced_words_count():
    # Texts made up for the test.
    read = toxicity.reader(toxicity.np.ones((toxicity.CLASSES,) * 3), {"you": 3.0, "oaf": 9.0})
    assert "oaf" in toxicity.features("you oaf", read) and "oaf" in toxicity.features("you, o a f!", read)
    assert {"笨蛋", "stup"} <= toxicity.features("你真是个笨蛋吗5tupid", read)


def test_empty_tables_give_empty_results(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = documents.withColumnRenamed("doc_id", "item_id")
    found = [near_duplicates(documents), remove_repeated_passages(documents), personal_data.mask_personal_data(documents)]
    found += [secret_scan.find_secrets(documents), license_scan.find_licenses(documents), find_benchmark_items(documents, benchmark)]
    found += [toxicity.score_toxicity(documents, labels)]
    assert [df.count() for df in found] == [0] * len(found)

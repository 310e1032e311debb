"""Jobs on whole tables against plain Python, over small tables with NULLs and repeated rows."""

import hashlib
import re
from collections import Counter

import pytest
import regex

from hourglass.llm import jobs


def rows_of(spark, folder, table, *columns):
    return [tuple(row) for row in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def found(df, *columns):
    return Counter(tuple(row) for row in df.select(*columns).collect())


def digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)).encode()).hexdigest()


def spans_by_form(text, kinds):
    """(start, place of the kind, kind, end) of each match that its check accepts."""
    return [
        (match.start(), place, kind, match.end())
        for place, (kind, pattern, accept) in enumerate(kinds)
        for match in re.finditer(pattern, text)
        if accept(match)
    ]


def passes_luhn(digits):
    doubled = [2 * int(d) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits_in(match):
    return re.sub("[^0-9]", "", match[0])


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    ("card", r"[0-9](?:[ -]?[0-9])+", lambda m: 12 <= len(digits_in(m)) <= 19 and passes_luhn(digits_in(m))),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits_in(m)) <= 15),
]
SECRET = [
    ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
    ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
]


@pytest.mark.parametrize(("job", "kinds"), [(jobs.personal_data_spans, PERSONAL), (jobs.secrets, SECRET)])
def test_spans_known_by_their_form(spark, odd, job, kinds):
    expected = Counter()
    for doc_id, text in rows_of(spark, odd, "documents", "doc_id", "text"):
        spans = spans_by_form(text or "", kinds)
        counts = Counter(kind for _, _, kind, _ in spans)
        expected[doc_id, *(counts[kind] for kind, _, _ in kinds), digest(spans)] += 1
    assert sum(n for row, n in expected.items() if any(row[1:-1])) > 0
    assert found(job(spark, odd), "doc_id", *(f"n_{kind}" for kind, _, _ in kinds), "base_sha256") == expected


def test_licence_names_are_counted_at_all_places(spark, odd):
    names = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    expected = Counter()
    for doc_id, text in rows_of(spark, odd, "documents", "doc_id", "text"):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for i in range(len(words)) for name, label in names.items() if words[i : i + len(name.split())] == name.split()]
        starts = [i for i, _ in places]
        expected[doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))] += 1
    assert found(jobs.licenses(spark, odd), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == expected


def test_urls_follow_the_longest_rule(spark, odd):
    expected = Counter()
    for page_id, url in rows_of(spark, odd, "pages", "page_id", "url"):
        host = path = ""
        if url and "://" in url:
            rest = re.split("[?#]", url.split("://", 1)[1], maxsplit=1)[0]
            host, slash, path = rest.partition("/")
            host, path = re.sub("[A-Z]+", lambda m: m[0].lower(), host), slash + path
        fitting = [r for r in jobs.URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fitting, key=lambda r: len(r.host + r.path), default=None)
        expected[page_id, host, path, best and best.host + best.path, best and best.verdict] += 1
    judged = Counter()
    for page_id, host, path, rule, verdict in jobs.url_verdicts(spark, odd).select("page_id", "host", "path", "rule", "verdict").collect():
        assert verdict in ("allow", "block")
        judged[page_id, host, path, rule, rule and verdict] += 1
    assert judged == expected


def test_documents_with_benchmark_items(spark, odd):
    def shingles(text):
        words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    items = {(item_id, frozenset(shingles(text))) for item_id, text in rows_of(spark, odd, "benchmark", "item_id", "text") if item_id is not None}
    expected = set()
    for doc_id, text in rows_of(spark, odd, "documents", "doc_id", "text"):
        own = shingles(text)
        expected |= {(doc_id, i, len(item & own), len(item)) for i, item in items if doc_id is not None and item and 5 * len(item & own) >= 4 * len(item)}
    assert found(jobs.benchmark_leaks(spark, odd), "doc_id", "item_id", "n_shared", "n_shingles") == Counter(expected)

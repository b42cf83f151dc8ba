"""Corpus queries as a whole, column by column, against plain Python over the given tables."""

import hashlib
import os
import re
import zlib

import pytest

from tandem.llm import queries


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def rows_of(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet").collect()


def test_secret_spans(spark, tables):
    known = {
        "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        "access": re.compile(r"(AKIA[A-Z0-9]+)"),
        "hex": re.compile(r"([0-9a-f]+)"),
    }
    least = {"assign": 12, "access": 18, "hex": 16}
    found = {r.doc_id: r for r in queries.secret_spans(spark, tables).collect()}
    docs = rows_of(spark, tables, "documents")
    assert len(found) == len(docs)
    for doc in docs:
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
            for order, (kind, pattern) in enumerate(known.items()) for m in pattern.finditer(doc.text or "") if len(m[1]) >= least[kind]
        ]
        listed = [text for _, _, text in sorted(spans)]
        row = found[doc.doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(t.startswith(kind) for t in listed) for kind in known]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("entropy")] == listed


def test_document_languages(spark, tables):
    docs = {r.doc_id: r for r in rows_of(spark, tables, "documents")}
    learned = {d.lang for d in docs.values() if d.lang is not None and zlib.crc32(str(d.doc_id).encode()) % 4 != 2}
    rows = queries.document_languages(spark, tables).collect()
    assert len(rows) == len(docs)
    right = []
    for r in rows:
        doc = docs[r.doc_id]
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        assert r.lang_pred == "und" if not any(map(str.isalpha, doc.text or "")) else r.lang_pred in learned
        if r.held_out and doc.lang is not None and len(doc.text or "") > 100:
            right.append(r.lang_pred == doc.lang)
    assert sum(right) >= 0.95 * len(right) > 0


def test_near_duplicate_groups(spark, tables):
    import xxhash

    def fingerprint(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    docs = sorted((r.doc_id, fingerprint(r.text)) for r in rows_of(spark, tables, "documents"))
    group = {doc: doc for doc, _ in docs}
    links = [(a, b) for i, (a, x) in enumerate(docs) for b, y in docs[i + 1 :] if (x ^ y).bit_count() <= 3]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    found = {(r.doc_id, r.fingerprint, r.component_id) for r in queries.near_duplicate_groups(spark, tables).collect()}
    assert found == {(doc, f"{value:016x}", group[doc]) for doc, value in docs}


def test_license_mentions(spark, tables):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    found = {r.doc_id: r for r in queries.license_mentions(spark, tables).collect()}
    docs = rows_of(spark, tables, "documents")
    assert len(found) == len(docs)
    for doc in docs:
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), doc.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = sorted((i, label) for p, label in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split())
        row, labels = found[doc.doc_id], sorted({label for _, label in places})
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(labels))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_quality_verdicts(spark, tables):
    found = {r.doc_id: r for r in queries.quality_verdicts(spark, tables).collect()}
    docs = rows_of(spark, tables, "documents")
    assert len(found) == len(docs)
    for doc in docs:
        text = doc.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 3000 else None
        lines, seen, repeated = text.split("\n"), set(), 0
        for line in filter(lambda line: re.search(r"[^\x20\x09-\x0D]", line), lines):
            repeated += line in seen
            seen.add(line)
        row = found[doc.doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), repeated)
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        if twice is not None:
            assert row.n_repeat_words == len({i + k for i, w in enumerate(windows) if w in twice for k in range(3)})
        assert row.base_failed == (len(words) < 50 or 100 * row.n_repeat_words > 50 * len(words))
        assert not (row.base_failed and row.kept)

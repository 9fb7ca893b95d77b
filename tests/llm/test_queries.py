"""The corpus jobs on a whole table with odd rows, against plain Python."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import duckdb
import pytest

from brindle.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def documents(folder):
    rows = duckdb.sql(f"SELECT doc_id, text, source, lang FROM '{folder}/documents.parquet'").fetchall()
    return {doc_id: rest for doc_id, *rest in rows}


def test_shards(spark, folder, documents):
    got = {r.doc_id: r for r in queries.sharded_documents(spark, folder).collect()}
    data = {k: (text or "").encode() for k, (text, *_) in documents.items()}
    assert {k: (r.size, r.text_crc32 or 0) for k, r in got.items()} == {k: (len(d) + 1, crc32(d)) for k, d in data.items()}
    sizes = Counter(r.shard for r in got.values())
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got.values()} == {(s, k) for s, n in sizes.items() for k in range(n)}


def test_secrets(spark, folder, documents):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    wanted = {}
    for key, (text, *_) in documents.items():
        found = [[m.span() for m in assign.finditer(text or "") if len(m[2]) >= 6]]
        found += [[m.span() for m in re.finditer(p, text or "") if len(m[0]) >= n] for p, n in (("AKIA[A-Z0-9]+", 20), ("[0-9a-f]+", 24))]
        spans = sorted((start, k, end) for k, spans in enumerate(found) for start, end in spans)
        written = ",".join(f"{('assign', 'access', 'hex')[k]}:{start}:{end}" for start, k, end in spans)
        wanted[key] = (*map(len, found), hashlib.sha256(written.encode()).hexdigest())
    got = queries.documents_with_secrets(spark, folder).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in got} == wanted


def test_repeats(spark, folder, documents):
    seen, wanted = set(), {}
    for key in sorted(documents):
        data = (documents[key][0] or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            piece = hash(data[k:k + 100])
            if piece in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(piece)
        rest = bytes(b for b, g in zip(data, gone) if not g)
        wanted[key] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(rest).hexdigest())
    got = queries.documents_without_repeats(spark, folder).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == wanted


def test_mix(spark, folder, documents):
    got = {r.doc_id: r for r in queries.mixed_documents(spark, folder).collect()}
    size = {k: len(WORD.findall(text or "")) for k, (text, *_) in documents.items()}
    assert {k: r.size for k, r in got.items()} == size
    sources = defaultdict(int)
    for key, (_, source, _) in documents.items():
        sources[source] += size[key]
    order = sorted(sources, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, left, open_ = {}, float(sum(sources.values())), set(order)
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if rate * weight[s] > 3 * sources[s]}
        for s in full or open_:
            target[s] = 3.0 * sources[s] if full else rate * weight[s]
            left -= target[s] if full else 0
        open_ = open_ - full if full else set()
    for source in order:
        rows = [r for k, r in got.items() if documents[k][1] == source]
        assert {r.source_size for r in rows} == {sources[source]} and rows[0].target == pytest.approx(target[source])
        assert abs(sum(r.taken for r in rows) - target[source]) <= max(r.size for r in rows)
    assert all(r.taken <= 3 * r.size for r in got.values())


def test_quality(spark, folder, documents):
    for r in queries.documents_by_quality(spark, folder).collect():
        text = documents[r.doc_id][0] or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)


def test_near_duplicates(spark, folder, documents):
    sets, holders = {}, defaultdict(list)
    for key, (text, *_) in documents.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
        for shingle in sets[key]:
            holders[shingle].append(key)
    group = {k: k for k in sets}
    for key in sorted(sets):
        common = Counter(other for shingle in sets[key] for other in holders[shingle] if other < key)
        for other, n in common.items():
            if 100 * n >= 85 * (len(sets[key]) + len(sets[other]) - n) and group[key] != group[other]:
                low, high = sorted((group[key], group[other]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = queries.near_duplicate_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {k: (len(s), group[k], group[k] == k) for k, s in sets.items()}


def test_languages(spark, folder, documents):
    got = {r.doc_id: r for r in queries.documents_by_language(spark, folder).collect()}
    assert {k: r.held_out for k, r in got.items()} == {k: crc32(str(k).encode()) % 4 == 2 for k in documents}
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, documents[k][0] or ""))) for k, r in got.items())
    judged = [r.lang_pred == documents[k][2] for k, r in got.items() if r.held_out and r.lang_pred != "und" and documents[k][2]]
    assert sum(judged) > 0.9 * len(judged)


def test_pieces_and_licenses(spark, folder, documents):
    assert all(r.decodes for r in queries.documents_as_pieces(spark, folder).collect())
    found = queries.documents_with_licenses(spark, folder).collect()
    assert {r.doc_id for r in found} == set(documents) and any(r.families for r in found)


def test_nearest_vectors(spark, folder):
    vectors = {k for k, in duckdb.sql(f"SELECT vec_id FROM '{folder}/embeddings.parquet' WHERE embedding IS NOT NULL").fetchall()}
    per = Counter(r.query_id for r in queries.nearest_vectors(spark, folder).collect())
    assert per == {k: 10 for k in vectors if k % 100 == 0}

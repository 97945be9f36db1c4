"""Corpus operators on small invented texts, compared with plain Python, odd rows included."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from syncwell.llm import (byte_bpe, decontamination, line_dedup, near_dedup, passage_dedup, quality_rules, suffix_sort,
                          token_rollup)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, n: int) -> str:
    r = np.random.RandomState(seed)
    return " ".join(f"w{i}" for i in r.randint(0, 500, n))


# Invented texts: null, empty, blank, short, repeated, periodic and very long ones, and near copies.
BASE = prose(1, 300)
TEXTS = [None, "", " \n\t ", "one two", "One  TWO", BASE, BASE, BASE.replace("w7 ", "x "), BASE + " tail", "ab " * 400,
         prose(2, 200) + "\n" + BASE[:600] + "\n" + prose(3, 50), "É漢字🙂\x00 " * 30, prose(4, 30_000), "x" * 5000, "# $ % " * 60]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}", i) for i, t in enumerate(TEXTS)]
    # ``key`` and ``words`` are extra columns whose names the operators also use inside.
    return spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, source string, words long, key string")


def test_quality_counts(docs):
    got = {r.doc_id: r for r in quality_rules.measure(docs).collect()}
    for i, text in enumerate(TEXTS):
        words, seen, repeats = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                repeats += line in seen
                seen.add(line)
        grams = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = Counter(grams)
        covered = {k + d for k, g in enumerate(grams) if counts[g] > 1 for d in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), repeats, len(covered))
        assert got[i].base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert quality_rules.keep_good(docs).columns == docs.columns


def test_rules_keep_the_verdict_in_any_order(docs):
    w = quality_rules.words(docs["text"])
    rules = quality_rules.STYLE_RULES
    a, b = (docs.select(quality_rules.passes(docs["text"], w, r).alias("x")).collect() for r in (rules, rules[::-1]))
    assert a == b


def test_short_items_in_long_documents_are_found(spark, docs):
    items = spark.createDataFrame([(0, BASE[100:220]), (1, prose(9, 40)), (2, None), (3, "a b"), (4, " ".join(TEXTS[12].split()[9000:9012])),
                                   (5, "ONE two"), (6, " ".join(TEXTS[12].split()[9000:9003])), (7, "漢字")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_contained(docs, items).collect()}

    def words(text):
        return WORD.findall((text or "").lower())

    def shingles(text, size):
        w = words(text)
        return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}

    expected = set()
    for r in items.collect():
        size = min(5, len(words(r.text)))
        wanted = shingles(r.text, size) if size else set()
        expected |= {(i, r.item_id) for i, t in enumerate(TEXTS)
                     if wanted and len(wanted & shingles(t, size)) >= 0.8 * len(wanted)}
    assert found == expected and {(5, 0), (10, 0), (12, 4), (3, 5), (4, 5), (12, 6)} <= found
    assert decontamination.remove_contaminated(docs, items).count() == len(TEXTS) - len({d for d, _ in found})
    assert decontamination.find_contained(docs, items.limit(0)).count() == 0


def test_lines_on_many_sites_go(spark):
    common = "This line stands everywhere."
    rows = [(i, f"{prose(i, 30)}\n{common}\n{prose(i + 99, 9)}", f"site{i % 12}") for i in range(24)]
    rows += [(24, common, "site1"), (25, None, None), (26, "", "site2")]
    out = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(out) == 27 and out[24] == common and out[25] is None and out[26] == ""
    assert all(out[i] == rows[i][1].replace(common + "\n", "") for i in range(24))


def test_lines_go_by_their_number_of_sites(spark):
    # Invented lines on 9 to 41 sites; short ones need four times as many.  Extra columns bear names used inside.
    spread = {"Share": 39, "Read more": 40, "Top of page": 10, "All rights kept": 9, "Sign up now": 41}
    rows = []
    for site in range(45):
        lines = [line for line, n in spread.items() if site < n]
        rows.append((site, "\n".join([prose(site, 40), *lines, "", prose(site + 99, 9)]), f"site{site}", site, site, "n", "c"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rest long, doc long, node string, common string")
    out = line_dedup.remove_boilerplate(docs)
    assert out.columns == docs.columns
    for r, old in zip(sorted(out.collect()), rows):
        kept = [x for x in old[1].split("\n") if spread.get(x, 0) < (40 if len(x.split()) < 3 else 10)]
        assert tuple(r) == (old[0], "\n".join(kept), *old[2:])
    assert line_dedup.remove_boilerplate(docs.limit(0)).count() == 0


def test_short_pages_lose_header_and_footer_but_copies_stay(spark):
    # Invented pages: a header and footer around few words of their own, and a widely copied document.
    header, footer = prose(50, 12), prose(51, 12)
    pages = [(i, f"{header}\n{prose(i, 8)}\n{footer}", f"site{i % 12}") for i in range(24)]
    article = "\n".join(prose(60 + i, 20) for i in range(12))
    copies = [(100 + i, article, f"site{i}") for i in range(12)]
    near = [(200, article.replace("\n", " new\n", 1), "site3"), (201, article + "\nRead more", None)]
    out = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(
        spark.createDataFrame(pages + copies + near, "doc_id long, text string, source string")).collect()}
    assert out == {i: prose(i, 8) for i in range(24)} | {i: t for i, t, _ in copies + near}


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_all_pairs(docs, size):
    def shingles(text):
        w = WORD.findall((text or "").translate(LOWER))
        return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())

    sets, group = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.group_similar(docs, shingle_words=size).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_chance_collisions_are_rare_and_fall_with_size():
    a, b = (np.random.RandomState(k).randint(0, 2**63, 500, dtype=np.uint64) for k in (1, 2))
    assert (near_dedup.registers(a) == near_dedup.registers(b)).sum() <= 3
    assert 0 < near_dedup.chance_collision(500, np.array([500]))[0] < 0.001


def test_suffix_order_with_queues_on_disk(monkeypatch):
    monkeypatch.setattr(suffix_sort.Buckets.__init__, "__defaults__", (10,))
    for seed in range(60):
        r = np.random.RandomState(seed)
        text = r.randint(97, 97 + r.randint(1, 5), r.randint(1, 150)).astype(np.uint8)
        raw = text.tobytes()
        assert suffix_sort.suffix_order(text, 2 * len(raw)).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


@pytest.mark.parametrize("sorted_segments", [1000, 0])
def test_repeated_passages_match_brute_force(docs, monkeypatch, sorted_segments):
    monkeypatch.setattr(passage_dedup, "SORTED_SEGMENTS", sorted_segments)
    raw = [(t or "").encode() for t in TEXTS]
    counts = Counter(b[i:i + 400] for b in raw for i in range(len(b) - 399))
    got = {r.doc_id: r for r in passage_dedup.remove_repeated(docs).collect()}
    for k, b in enumerate(raw):
        gone = np.zeros(len(b) + 1, dtype=bool)
        for i in range(len(b) - 399):
            if counts[b[i:i + 400]] > 1:
                gone[i:i + 400] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (got[k].n_bytes, got[k].n_removed, got[k].n_spans) == (len(b), int(gone.sum()), spans)
        assert bytes(got[k].kept) == bytes(x for x, g in zip(b, gone) if not g)


@pytest.mark.parametrize("sorted_segments", [1000, 0])
def test_passages_of_a_row_without_key_are_still_found_elsewhere(spark, monkeypatch, sorted_segments):
    monkeypatch.setattr(passage_dedup, "SORTED_SEGMENTS", sorted_segments)
    rows = spark.createDataFrame([(None, BASE), (1, BASE), (2, BASE), (3, prose(77, 300))], "doc_id long, text string")
    removed = {r.doc_id: r.n_removed for r in passage_dedup.remove_repeated(rows).collect()}
    assert removed == {None: 0, 1: len(BASE), 2: len(BASE), 3: 0}


def test_tokens_round_trip_and_equal_tiktoken(docs):
    import tiktoken

    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                              special_tokens={})
    encoded = byte_bpe.encode(docs)
    digests = {r.doc_id: r for r in byte_bpe.digests(encoded).collect()}
    for r in encoded.collect():
        text = TEXTS[r.doc_id] or ""
        assert r.ids == other.encode_ordinary(text) and bytes(r.decoded) == text.encode()
        assert digests[r.doc_id].ids_sha256 == hashlib.sha256(" ".join(map(str, r.ids)).encode()).hexdigest()


def test_token_totals_follow_inserts_revisions_and_deletes(spark, tmp_path):
    state, kind = str(tmp_path / "state"), "key long, source string, lang string, tokens long, version string"
    batch = lambda *rows: spark.createDataFrame([(*r, "v1") for r in rows], kind)
    read = lambda: {(r.source, r.lang): (r.docs, r.tokens) for r in token_rollup.totals(spark, state).collect()}
    first = batch((1, "a", "en", 10), (2, "a", "en", 5), (3, "b", None, 7), (None, "b", "en", 9))
    assert token_rollup.apply_batch(state, 0, first)
    assert read() == {("a", "en"): (2, 15), ("b", None): (1, 7)}
    assert not token_rollup.apply_batch(state, 0, first)
    gone = spark.createDataFrame([(3,), (99,), (3,)], "key long")
    assert token_rollup.apply_batch(state, 1, batch((1, "c", "en", 12), (4, "a", "en", 1)), gone)
    assert read() == {("a", "en"): (2, 6), ("c", "en"): (1, 12)}
    # Compacting changes no total, and later batches still find the current rows.
    assert token_rollup.compact(spark, state) == 1
    assert read() == {("a", "en"): (2, 6), ("c", "en"): (1, 12)}
    assert token_rollup.apply_batch(state, 2, batch((1, "c", "de", 3), (3, "b", None, 8)), spark.createDataFrame([(2,)], "key long"))
    assert read() == {("a", "en"): (1, 1), ("c", "de"): (1, 3), ("b", None): (1, 8)}
    with pytest.raises(ValueError):
        token_rollup.apply_batch(str(state), -1, first)


def test_totals_without_batches_are_empty(spark, tmp_path):
    assert token_rollup.totals(spark, str(tmp_path / "none")).collect() == []
    assert token_rollup.compact(spark, str(tmp_path / "none")) is None

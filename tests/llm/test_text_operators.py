"""Corpus operators on small made-up texts, against plain statements of what they return."""

import io
import os
import re
import time
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import decontamination, jaccard_join, neighbours, packing, preferences, pseudonyms, quality, token_histogram, toxicity, warc
from ledgerline.llm.tokens import tokenizer_file, tokenizer_json

SCHEMA = "doc_id long, text string, lang string, source string, length int, pseudonyms string"  # the last two clash with results
RNG = np.random.default_rng(5)
VOCABULARY = ["".join(RNG.choice(list("abcdefgé"), 5)) for _ in range(400)]


def words(n):
    return " ".join(RNG.choice(VOCABULARY, n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, 1, "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    base, long = words(60), words(9000)
    near = base.split(" ")
    near[30] = "changed"
    return [(1, base), (2, base), (3, " ".join(near)), (4, None), (5, ""), (6, "  \n "), (7, long), (7, long), (8, "One two"), (9, "one TWO"), (10, words(50)), (None, base), (12, "a  b   c é d "), (13, base + " " + words(10))]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files here")
    return tokenizer_json(tokenizer_file())


def test_packing_covers_every_token_without_gaps(spark, odd_texts, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    rows = packing.pack(packing.token_pieces(frame(spark, odd_texts), tokenizer)).collect()
    want = sorted(plain.encode(t or "", add_special_tokens=False).ids + [2] for _, t in odd_texts)
    whole = {}
    for r in sorted(rows, key=lambda r: (r.doc_id or 0, r.piece, r.ids)):
        whole.setdefault((r.doc_id, r.piece), []).append(np.frombuffer(r.ids, "<u4").tolist())
        assert r.length == len(r.ids) // 4 <= 1024
    copies = {d: len(v) for (d, p), v in whole.items() if p == 0}
    got = sorted(sum((whole[d, p][k] for p in range(1 + max(q for e, q in whole if e == d))), []) for d, n in copies.items() for k in range(n))
    assert got == want
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
    assert packing.pack(packing.token_pieces(frame(spark, []), tokenizer)).count() == 0


def test_packing_moves_no_token_ids(spark, odd_texts, tokenizer):
    """Pieces stay where they were read: only counts by length are sorted or sent between tasks."""
    packed = packing.pack(packing.token_pieces(frame(spark, odd_texts).repartition(3), tokenizer))
    plan = packed._jdf.queryExecution().optimizedPlan().toString(), packed._jdf.queryExecution().executedPlan().toString()
    assert "ids#" in plan[0] and "SortMergeJoin" not in plan[1]
    assert not [line for line in plan[1].splitlines() if "ids#" in line and ("Sort [" in line or "Window [" in line)]
    places = [(r.sequence_id, r.offset) for r in packed.collect()]
    assert len(set(places)) == len(places)


@pytest.mark.parametrize("lengths", [RNG.integers(1, 1025, 4000), RNG.integers(300, 600, 4000), np.full(50, 400)])
def test_packing_needs_few_sequences(lengths):
    histogram = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True), strict=True)}
    plan = packing.packing_plan(histogram, 1024)
    free, best_fit = [0] * 1025, 0
    for n in sorted(map(int, lengths), reverse=True):
        room = next((r for r in range(n, 1025) if free[r]), None)
        best_fit += room is None
        free[room or 1024] -= room is not None
        free[(room or 1024) - n] += 1
    assert len({q for _, _, n, first, _ in plan for q in range(first, first + n)}) <= 1.01 * best_fit + 1


def test_token_totals(spark, odd_texts, tokenizer):
    from ledgerline.llm.tokens import ByteLevelEncoder

    encode = ByteLevelEncoder(tokenizer).encode
    lengths = np.array([len(encode(t)) // 4 for _, t in odd_texts])
    rows = token_histogram.context_totals(token_histogram.length_histogram(frame(spark, odd_texts), tokenizer)).collect()
    assert {r.n_tokens for r in rows} == set(lengths.tolist())
    for r in rows:
        within = lengths <= r.n_tokens
        assert (r.documents_within, r.tokens_within, r.tokens_truncated) == (within.sum(), lengths[within].sum(), np.minimum(lengths, r.n_tokens).sum())


def test_near_duplicates_equal_brute_force(spark, odd_texts):
    more = odd_texts + [(100 + i, " ".join(w if RNG.random() > 0.03 else words(1) for w in odd_texts[0][1].split(" "))) for i in range(40)]

    def shingle_set(text):
        own = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets = [shingle_set(t) for _, t in more]
    group = list(range(len(more)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and None not in (more[i][0], more[j][0]) and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((more[i][0] for i in range(len(more)) if group[i] == g and more[i][0] is not None), default=None) for g in group}
    want = sorted(((d, len(s), least[g]) for (d, _), s, g in zip(more, sets, group, strict=True)), key=str)
    for limit in (jaccard_join.SMALL_REGION, 3):  # also with every region taken as large
        jaccard_join.SMALL_REGION, before = limit, jaccard_join.SMALL_REGION
        got = sorted(map(tuple, jaccard_join.near_duplicates(frame(spark, more)).collect()), key=str)
        jaccard_join.SMALL_REGION = before
        assert got == want
    kept = jaccard_join.one_of_each(frame(spark, odd_texts))
    assert kept.columns == SCHEMA.replace(",", "").split(" ")[::2]
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 4, 5, 6, 7, 8, 10, 12]


def test_copies_of_a_text_without_id_are_still_linked(spark):
    base = words(60)
    near = base.split(" ")
    near[30] = "changed"
    rows = frame(spark, [(None, base), (2, base), (3, " ".join(near))]).coalesce(1)
    assert {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(rows).collect()} == {None: None, 2: 2, 3: 2}


def test_common_shingles_are_counted_over_all_texts(spark):
    """A passage that few of very many texts share counts as common and brings none of them together."""
    passage = "one passage that some texts share"  # two shingles of five words
    texts = [(i, " ".join(f"{c}{i}" for c in "abcdefgh") + (" " + passage if i % 10_000 == 0 else "")) for i in range(40_000)]
    docs = frame(spark, texts).select("doc_id", "text")
    assert jaccard_join.common_shingles(docs)[1].tolist() == [4, 4]
    assert jaccard_join.regions(jaccard_join.shingle_sets(docs)).isEmpty()


def test_common_shingles_take_few_bytes_where_they_are_gathered(spark):
    passage = " ".join(f"w{i}" for i in range(60_000))
    docs = frame(spark, [(i, f"t{i} {passage}") for i in range(3)]).select("doc_id", "text")
    tracemalloc.start()
    try:
        names, _ = jaccard_join.common_shingles(docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(names) == 59_996
    assert peak < 100 * len(names)


def test_near_copies_are_dropped_however_texts_are_sent(spark, monkeypatch):
    base = [words(60) for _ in range(5)]
    rows = [(i, t) for i, t in enumerate(base)] + [(10 + i, t + " more") for i, t in enumerate(base)] + [(0, base[0]), (1, words(9)), (None, base[2]), (None, base[2])]
    for limits in ((500_000, 5_000_000), (0, 5_000_000), (0, 0)):
        monkeypatch.setattr(jaccard_join, "BROADCAST_ROWS", limits[0])
        monkeypatch.setattr(jaccard_join, "BROADCAST_IDS", limits[1])
        kept = [(r.doc_id, r.text) for r in jaccard_join.one_of_each(frame(spark, rows)).collect()]
        assert sorted(kept, key=str) == sorted({*rows[:5], rows[-3], rows[-1]}, key=str)


def test_benchmark_passages(spark):
    item, short = words(14), "Só curto"
    texts = [(1, "Before. " + item.upper().replace("É", "é").replace(" ", " -- ") + "! After"), (2, words(30)), (3, None), (4, "é só CURTO"), (5, " ".join(item.split(" ")[:9]))]
    items = spark.createDataFrame([(7, item), (8, short), (9, None), (10, "..."), (11, item)], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.find_benchmark(frame(spark, texts), items).collect()}
    assert [(rows[i].n_words, rows[i].n_hit, rows[i]["items"]) for i in range(1, 6)] == [(16, 14, ["11", "7"]), (30, 0, []), (0, 0, []), (3, 2, ["8"]), (9, 0, [])]
    (span,) = rows[1].spans
    assert texts[0][1][span.start : span.end] == item.upper().replace("É", "é").replace(" ", " -- ")
    assert decontamination.find_benchmark(frame(spark, []), items).count() == 0


def test_large_benchmark_is_read_in_parts(spark, monkeypatch):
    texts = [(i, words(40)) for i in range(6)] + [(6, None), (6, None)]
    items = spark.createDataFrame([(i, " ".join(t.split(" ")[i : i + 25])) for i, t in texts[:4]] + [(9, VOCABULARY[0]), (10, texts[0][1])], "item_id long, text string")
    found = lambda: sorted(map(repr, decontamination.find_benchmark(frame(spark, texts), items).collect()))
    whole = found()
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 200)
    assert len(list(decontamination.parts(items.collect()))) > 3
    assert found() == whole


def test_short_items_drop_only_what_they_make_up(spark, tmp_path):
    passage = words(12)
    texts = [(1, "Paris " + words(30)), (2, "Paris!"), (3, words(30) + " " + passage), (4, "yes Paris no"), (5, None), (6, "yes yes, no")]
    items = [(1, "Paris"), (2, passage), (3, "yes"), (4, "no")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, frame(spark, texts), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5]


def test_archives_read_back(spark, tmp_path):
    page = "<p>" + "ä" * 60
    rows = [(3, "http://a/ b", page), (1, "http://b", page), (1, "http://b", page), (2, None, None), (4, "u", "short"), (5, "u", "short"), (None, "u", "x" * 200)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = warc.read_archives(archives).select(warc.page_of(F.col("record_id")), "record_type", warc.page_of(F.col("refers_to")), "payload_bytes").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(3, "revisit", 1, 123), (1, "response", None, 123), (1, "revisit", 1, 123), (2, "response", None, 0), (4, "response", None, 5), (5, "response", None, 5), (None, "response", None, 200)], key=str)
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "e"))).count() == 0


def test_damaged_archive_is_refused():
    """The damage is made for this test."""
    whole = warc.record(1, "u", b"x" * 300, __import__("hashlib").sha256(b"x" * 300).hexdigest(), None, None, 1, "2000-01-01T00:00:00Z")
    assert next(warc.read_records(io.BytesIO(whole + whole)))["payload"] == b"x" * 300
    with pytest.raises(ValueError, match="ends before"):
        list(warc.read_records(io.BytesIO(whole[:-30])))
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(zlib.compress(zlib.decompress(whole, 31).replace(b"xxx\r\n", b"xxy\r\n"), wbits=31))))


def test_pseudonyms_keep_format_and_links(spark):
    """All personal data here is made up."""
    key = b"a key"
    values = {"email": "jo.doe7@example.com", "ip": "10.0.255.1", "date": "2020-02-29", "card": "4111 1111 1111 1111", "phone": "+1 (487) 555-0123", "national": "123-45-6789"}
    for kind, value in values.items():
        new = pseudonyms.pseudonym(kind, value, key)
        assert new != value and pseudonyms.pseudonym(kind, new, key, back=True) == value
    text = "Call +1 (487) 555-0123, card 4111111111111111, no card 4111111111111112, version 1.2, 999.1.1.1 or 2021-02-30."
    rows = pseudonyms.pseudonymize(frame(spark, [(1, text), (2, "4111-1111-1111-1111"), (3, None), (4, "")]), key).orderBy("doc_id").collect()
    assert [p.kind for p in rows[0].pseudonyms] == ["phone", "card"]
    assert rows[0].pseudonyms[1].value == rows[1].text.replace("-", "")
    assert "4111111111111112" in rows[0].text and "999.1.1.1 or 2021-02-30." in rows[0].text
    assert (rows[2].text, rows[3].text) == (None, "")


@pytest.mark.parametrize(("text", "kinds"), [
    ("4111 1111 1111 1111 123", ["card"]), ("4111 1111 1111 1111 12/27", ["card"]), ("2 4111111111111111", ["card"]), ("12 4111-1111-1111-1111-9", ["card"]),
    ("123-45-6789 2020-01-02", ["national", "date"]), ("25/12/2024", ["date"]), ("12.25.2024", ["date"]), ("2024-05-01T10:00", ["date"])])
def test_values_beside_other_numbers_are_replaced(text, kinds):
    """All personal data here is made up."""
    new, found = pseudonyms.replace_all(text, b"a key")
    assert [f["kind"] for f in found] == kinds
    assert not any(v in new for v in ("1111 1111", "1111-1111", "11111111", "123-45-6789", "2020-01-02", "25/12/2024", "12.25.2024", "2024-05-01"))
    for f in found:
        old = pseudonyms.pseudonym(f["kind"], f["value"], b"a key", back=True)
        assert old in text and new[f["start"] :].startswith(f["value"])


def test_permutation_reaches_every_value():
    assert len({tuple(pseudonyms.permute([a, b], [7, 5], b"k", "t")) for a in range(7) for b in range(5)}) == 35


def test_preferences_share_one_prompt(spark):
    """The chat turns are made up."""
    rows = [(1, True, 0, "user", "Hi"), (1, True, 1, "assistant", "Hello"), (1, False, 0, "user", "Hi"), (1, False, 1, "assistant", "No"), (1, False, 2, "user", None),
            (2, True, 0, "user", "Same"), (2, False, 0, "user", "Same"), (3, True, 0, None, "Alone")]
    got = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(rows, "pair_id long, chosen boolean, turn int, role string, text string")).collect()}
    assert got[1].prompt == "<|user|>\nHi<|end|>\n"
    assert [tuple(s) for s in got[1].rejected] == [("<|assistant|>\n", False), ("No<|end|>\n", True), ("<|user|>\n", False), ("<|end|>\n", False)]
    assert (got[2].prompt_turns, got[2].chosen, got[2].rejected) == (1, [], [])
    assert (got[3].prompt_turns, len(got[3].chosen), got[3].rejected) == (0, 2, [])


def test_nearest_vectors_mostly_found(spark):
    vectors = RNG.normal(size=(1500, 16))
    vectors[40] *= 3  # so its copies are nearest to it
    vectors[50:80] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0, None] * 8), (9005, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got[40] == list(range(50, 70))
    hits = [len(set(np.argsort(-np.where(np.arange(1500) == q, -9e9, vectors @ vectors[q]), kind="stable")[:20]) & set(found)) for q, found in got.items()]
    assert len(hits) == 75 and np.mean(hits) >= 18
    assert neighbours.nearest(df.limit(0), df).count() == 0


@pytest.mark.parametrize("curves_from", [neighbours.CURVES_FROM, 1000])
def test_one_long_vector_hides_no_others(spark, monkeypatch, curves_from):
    monkeypatch.setattr(neighbours, "CURVES_FROM", curves_from)
    vectors = RNG.normal(size=(4000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[7] *= 50
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(df, df.where("vec_id % 40 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = [len(set(np.argsort(-np.where(np.arange(4000) == q, -9e9, vectors @ vectors[q]))[:20]) & found) for q, found in got.items()]
    assert len(hits) == 100 and np.mean(hits) >= (20 if curves_from > 4000 else 18)


def test_pairs_found_in_many_blocks_count_once_and_fast():
    ids, scores = np.tile(np.arange(30_000), 3), np.tile(np.arange(30_000) // 2 / 7, 3)
    start = time.process_time()
    got = neighbours.first_distinct(ids, scores, 4)
    assert [x.tolist() for x in got] == [[29_998, 29_999, 29_996, 29_997], [14_999 / 7] * 2 + [14_998 / 7] * 2]
    assert time.process_time() - start < 2  # comparing all pairs with each other takes minutes


def test_few_vectors_are_all_returned(spark):
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(RNG.normal(size=(21, 8)))], "vec_id long, embedding array<double>")
    assert {r["count"] for r in neighbours.nearest(df, df).groupBy("query_id").count().collect()} == {20}


def test_repeats_count_for_toxicity():
    """The insults are made up for the test."""
    ratios = toxicity.WordRatios({g: 1.0 for g in toxicity.grams("snurfhead")})
    assert ratios.features("snurfhead " * 39 + "a b c d")[0] > 2 * ratios.features("snurfhead a b c d")[0]


def test_late_letters_count_for_toxicity():
    """The insults are made up for the test."""
    ratios = toxicity.WordRatios({g: 1.0 for g in toxicity.grams("snurfhead")})
    for run in ("字" * 300 + "snurfhead", "some/ordinary/words/joined/by/signs/and/then/snurfhead"):
        assert max(ratios[w] for w in toxicity.distinct_words(run)) >= 5


def test_learned_scores_tell_held_out_labels(spark):
    """The insults are made up for the test."""
    bad = [i % 3 == 0 for i in range(240)]
    texts = [(i, words(40) + (" snurfhead grobbly" if b else "")) for i, b in enumerate(bad)]
    labels = spark.createDataFrame([(i, int(b), int(not b)) for i, b in enumerate(bad) if i < 180] + [(None, 1, 1), (5, None, None)], "doc_id long, toxic int, quality int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(frame(spark, texts + [(999, None)]), labels).collect()}
    assert all((got[i] > 0.5) == bad[i] for i in range(180, 240)) and got[999] < 0.5
    junk = [(i, "$$ %% ## " * 30 if b else t) for (i, t), b in zip(texts, bad, strict=True)]
    rows = {r.doc_id: r.quality_score for r in quality.score_quality(frame(spark, junk + [(999, None)]), labels).collect()}
    assert len(rows) == 241 and all((rows[i] > 0.5) != bad[i] for i in range(180, 240))
    assert toxicity.score_toxicity(frame(spark, texts[:3]), labels.limit(0)).count() == 3

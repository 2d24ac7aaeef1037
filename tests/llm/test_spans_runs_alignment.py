"""Linked credentials, runs of repeated words and aligned tokens, against plain statements of what they return."""

import os
import random
from collections import Counter

import pytest

from ledgerline.llm import alignment, credentials, periodic
from ledgerline.llm.tokens import encoder, tokenizer_file, tokenizer_json

SCHEMA = "doc_id long, text string, lang string, spans int, groups string"  # the last two clash with results


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None, 1, "x") for i, t in texts], SCHEMA)


# All names, keys and addresses below are made up for the tests.
KEY = "AKIA" + "EXAMPLE4TEST2ONLY"[:16]
OPAQUE = "mAdeUpForThisTest0123456789abcdefGHIJKLM"


def found(text, **how):
    return [(kind, text[start:end]) for kind, start, end in credentials.credentials_in(text, **how)[0]]


def test_strong_secrets_stand_alone():
    assert found(f"é {KEY}\n\npassword: hunter42, token=short {'0a' * 12}") == [("access", KEY), ("assign", "password: hunter42"), ("hex", "0a" * 12)]
    assert found("TOKEN='" + "ab" * 12) == [("assign", "TOKEN='" + "ab" * 12), ("hex", "ab" * 12)]


def test_weak_candidates_need_what_completes_them():
    assert found(f"key {OPAQUE} alone") == []
    assert found("see https://example.org and user = anna") == []
    whole = f"user = anna\n{OPAQUE}\nhttps://example.org/in"
    assert [k for k, _ in found(whole)] == ["login", "opaque", "endpoint"]
    assert found(whole.replace("\n", "\n\n")) == []  # each in a scope of its own
    assert found(f"user = anna {'x ' * 200}{OPAQUE}") == []  # too far apart
    assert [k for k, _ in found(f"user = anna {'x ' * 200}{OPAQUE}", reach=500)] == ["login", "opaque"]


def test_nearest_parts_equal_a_search_over_all():
    rng = random.Random(3)
    for _ in range(500):
        parts = [("k", a, a + rng.randint(1, 30)) for a in (rng.randint(0, 300) for _ in range(rng.randint(0, 8)))]
        span = ("k", a := rng.randint(0, 300), a + rng.randint(1, 30))
        gap = lambda s: max(0, s[1] - span[2], span[1] - s[2])
        near = credentials.Side(parts).nearest(span, 40)
        want = min(map(gap, parts), default=99)
        assert (near is None and want > 40) or gap(near) == want


def test_credentials_of_odd_rows(spark):
    text = f"host: db.example.org\nlogin: anna\nsecret = {OPAQUE}"
    rows = credentials.find_credentials(frame(spark, [(1, text), (1, text), (2, None), (3, ""), (None, "secret=abcdef"), (4, "plain words")])).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == 6 and by_id[2].spans == by_id[3].spans == by_id[4].spans == []
    assert [s.kind for s in by_id[None].spans] == ["assign"] and by_id[None].credentials == []
    (credential,) = by_id[1].credentials
    assert (credential.secret.kind, credential.identifier.kind, credential.endpoint.kind) == ("assign", "login", "endpoint")
    assert credentials.find_credentials(frame(spark, [])).count() == 0


def all_runs(words, shortest=12):
    """Every period tried at every place."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - at + period >= max(shortest, 2 * period):
                runs.setdefault((at - period, end), period)
            at = max(end, at + 1)
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def test_runs_equal_brute_force():
    rng = random.Random(7)
    total = 0
    for _ in range(1500):
        words = rng.choices("abcdefghijklmnopqrstuvwxyz"[:rng.choice([1, 2, 3, 5, 26])], k=rng.randint(0, 100))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = (words[at:at + rng.randint(1, 20)] * 9)[:rng.randint(0, 80)]
        want = all_runs(words)
        assert periodic.find_runs(words) == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert periodic.collapse(words, want) == [w for i, w in enumerate(words) if i not in dropped]
        total += len(want)
    assert total > 1000


def test_long_repetitions_stay_cheap():
    assert periodic.find_runs(["a"] * 50_000) == [(0, 50_000, 1)]
    halves = (["a", "b"] * 5_000 + ["x"]) * 2
    assert periodic.find_runs(halves) == [(0, 10_000, 2), (0, 20_002, 10_001), (10_001, 10_000, 2)]


def test_runs_of_odd_rows(spark):
    line = "again and so on "
    rows = periodic.periodic_runs(frame(spark, [(1, "well " + line * 5 + "end"), (1, "well " + line * 5 + "end"), (2, None), (3, " \n"), (None, "one two")])).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == 5 and [tuple(r) for r in by_id[1].runs] == [(1, 15, 3)]
    assert by_id[1].collapsed == "well again and so on end"
    assert by_id[2].runs == by_id[3].runs == [] and by_id[2].collapsed == by_id[3].collapsed == "" and by_id[None].collapsed == "one two"
    assert periodic.periodic_runs(frame(spark, [])).count() == 0


@pytest.fixture(scope="module")
def models():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files here")
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return tokenizer_json(tokenizer_file()), f.read()


def random_texts(n):
    """Made-up texts with every kind of white space, signs, several scripts and strings that look like special tokens."""
    rng = random.Random(11)
    parts = [*"ab,.'1 2é中 \t\n \x1c\x85 　<>|0", "  ", " ", " ", " ", "<s>", "<0x41>", "<|endoftext|>", "\x00", "ing", "the", "'re", "é", "😀"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(n)]


def test_words_give_the_tokenizers_own_ids(models):
    from tokenizers import Tokenizer

    plain, special = Tokenizer.from_str(models[0]), Tokenizer.from_str(models[0])
    plain.encode_special_tokens = True
    both = alignment.TwoTokenizers(*models)
    latin = random.Random(2)
    for text in [*random_texts(5000), *("".join(latin.choices(["ab", "é", "ing", "'s", "'re", " ", "  ", "\n", "\t", "7", ".,", "×", "<|endoftext|>"], k=12)) for _ in range(3000)), "ab" * 3000]:
        ids, _, pieces, _ = (found.tolist() for found in both.encode(text))
        assert ids == plain.encode(" " + text, add_special_tokens=False).ids and pieces == both.b.encode(text)
        assert memoryview(encoder(models[0]).encode(text)).cast("I").tolist() == special.encode(text, add_special_tokens=False).ids


def test_alignment_equals_byte_by_byte_comparison(spark, models):
    both = alignment.TwoTokenizers(*models)
    texts = [*random_texts(150), "one longer text " * 40, None, "", "a ▁ b", "the same", "the same"]
    links, want = {}, {}
    for i, text in enumerate(texts):
        if not text or "▁" in text:  # the piece tokenizer turns that sign into a blank
            want[i] = (0, 0, 0, 0, "")
            continue
        a, a_ends, b, b_ends = (found.tolist() for found in both.encode(text))
        own_a, own_b = ([k for k, (x, y) in enumerate(zip([0, *ends], ends)) for _ in range(y - x)] for ends in (a_ends, b_ends))
        pairs = sorted(set(zip(own_a, own_b, strict=True)))
        links[i] = [(a[x], b[y]) for x, y in pairs]
        cuts = sorted({0, *a_ends} & {0, *b_ends})
        groups = [",".join(str(a[k]) for k in sorted(set(own_a[x:y]))) + "|" + ",".join(str(b[k]) for k in sorted(set(own_b[x:y]))) for x, y in zip(cuts, cuts[1:])]
        want[i] = (len(a), len(b), len(groups), len(pairs), ";".join(groups))
    counts = Counter(pair for own in links.values() for pair in set(own))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    aligned = alignment.align_tokens(frame(spark, list(enumerate(texts))), *models)
    for frequent in (5, 250_000):  # nearly all pairs shuffled, then nearly all broadcast
        rows = {r.doc_id: r for r in alignment.with_corpus_counts(aligned, frequent).collect()}
        assert len(rows) == len(texts)
        for i, r in rows.items():
            own = links.get(i, [])
            assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == want[i]
            assert (r.n_best, r.count_sum) == (sum(counts[p] == best[p[0]] for p in own), sum(counts[p] for p in own))
    assert alignment.with_corpus_counts(alignment.align_tokens(frame(spark, []), *models)).count() == 0


def test_word_pattern_keeps_other_white_space():
    assert periodic.WORD.findall("a b c\x0bd") == ["a b", "c", "d"]

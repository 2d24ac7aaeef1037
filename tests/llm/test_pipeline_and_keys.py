"""The whole corpus pipeline, scores from few labels, and pseudonyms that reveal nothing of one another."""

import datetime as dt
import os

import pytest

import corpus_pipeline
from ledgerline.llm import jobs, pseudonyms, quality


def test_pipeline_packs_every_token_of_what_it_keeps(spark, small):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files here")
    rows = corpus_pipeline.run(spark, small).collect()
    documents = {r.doc_id for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id").collect()}
    kept = {r.doc_id for r in rows}
    assert kept < documents and len(kept) > len(documents) / 2
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024


@pytest.mark.parametrize("n", [0, 1, 2, 8])
def test_quality_from_few_labels(spark, n):
    docs = spark.createDataFrame([(i, "some plain words here, and a few more" if i % 2 else "$$ ## 99 %% @@ " * 5) for i in range(12)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(n)], "doc_id long, quality int")
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(docs, labels).collect()}
    assert len(scores) == 12 and all(0 <= s <= 1 for s in scores.values())
    assert n < 2 or all((scores[i] > 0.5) == (i % 2 == 1) for i in range(12))


def test_dates_move_by_different_amounts():
    """One known date must not tell the others."""
    days = [dt.date(2020, 1, 13) + dt.timedelta(days=i) for i in range(18)]
    new = [dt.date.fromisoformat(pseudonyms.pseudonym("date", d.isoformat(), b"a key")) for d in days]
    assert len({(b - a).days for a, b in zip(days, new, strict=True)}) == len(days) == len(set(new))
    assert [pseudonyms.pseudonym("date", d.isoformat(), b"a key", back=True) for d in new] == [d.isoformat() for d in days]
    for size in (1, 2, 7, 26, 90):
        moved = [pseudonyms.permute([v], [size], b"k", "t") for v in range(size)]
        assert sorted(moved) == [[v] for v in range(size)]
        assert [pseudonyms.permute(m, [size], b"k", "t", back=True) for m in moved] == [[v] for v in range(size)]


@pytest.mark.parametrize(("text", "kind"), [("on 2020/01/02.", "date"), ("call +44 20 7946 0958 now", "phone")])
def test_more_forms_of_values(text, kind):
    """All personal data here is made up."""
    new, found = pseudonyms.replace_all(text, b"a key")
    assert [f["kind"] for f in found] == [kind] and new != text


def test_a_session_keeps_its_own_key(spark):
    spark.conf.unset(jobs.PSEUDONYM_KEY)
    key = jobs.pseudonym_key(spark)
    assert len(key) == 64 and jobs.pseudonym_key(spark) == key
    spark.conf.unset(jobs.PSEUDONYM_KEY)
    assert jobs.pseudonym_key(spark) != key

"""More workbooks than may be broadcast are joined by shuffles, with equal results."""

from ledgerline.plans import jobs, master


def test_cleaning_without_broadcasts(spark, small, monkeypatch):
    usual = jobs.clean_sales(spark, small)
    log = jobs.quality_log(spark, small)
    monkeypatch.setattr(master, "MAX_BROADCAST_WORKBOOKS", 0)
    monkeypatch.setattr(master, "MAX_BROADCAST_HEADERS", 0)
    assert sorted(jobs.clean_sales(spark, small).collect(), key=repr) == sorted(usual.collect(), key=repr)
    assert sorted(jobs.quality_log(spark, small).collect()) == sorted(log.collect())

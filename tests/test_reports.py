import duckdb
import pytest

from cyclebill.plans import report_jobs as RJ


def test_active_cards_within_five_percent(spark, sf001):
    got = {r.txn_date: r.active_cards for r in RJ.approx_active_cards_per_day(spark, sf001).collect()}
    exact = dict(duckdb.sql(
        f"SELECT txn_date, COUNT(DISTINCT card_id) FROM '{sf001}/card_txns.parquet' "
        "WHERE amount > 0 GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_cards(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.card_id: r.share for r in RJ.approx_heavy_cards(spark, d).collect()}
    per = duckdb.sql(
        f"WITH t AS (SELECT DISTINCT txn_id, card_id FROM '{d}/card_txns.parquet') "
        "SELECT card_id, COUNT(*) * 1.0 / SUM(COUNT(*)) OVER () FROM t GROUP BY card_id").fetchall()
    for card, share in per:
        if share >= 0.01:
            assert card in got and abs(got[card] - share) <= 0.1 * share
        if share < 0.009:
            assert card not in got
    assert 10000000001 in got

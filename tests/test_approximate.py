"""Approximate summaries stay within their stated error against exact answers."""

from __future__ import annotations

from marquee.plans import analytics
from oracle import duck_rows


def test_distinct_renters_within_five_percent(spark, medium):
    got = {(r[0], r[1]): r[2] for r in analytics.approx_distinct_renters(spark, medium).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck_rows(
        "SELECT i.store_id, CAST(date_trunc('month', r.rental_date) AS DATE), count(DISTINCT r.customer_id)"
        " FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1, 2", medium)}
    assert set(got) == set(exact)
    close = sum(1 for k, v in exact.items() if abs(got[k] - v) <= 0.05 * v)
    assert close >= 0.95 * len(exact)


def test_rental_hours_quantiles_rank_error(spark, medium):
    hours = duck_rows(
        "WITH r AS (SELECT DISTINCT rental_id, inventory_id, rental_date, return_date FROM rental"
        "           WHERE return_date IS NOT NULL)"
        " SELECT i.store_id, (epoch_us(return_date) - epoch_us(rental_date)) / 3600000000.0"
        " FROM r JOIN inventory i ON i.inventory_id = r.inventory_id"
        " WHERE return_date >= rental_date", medium)
    by_store = {}
    for s, h in hours:
        by_store.setdefault(s, []).append(h)
    for row in analytics.approx_rental_hours_quantiles(spark, medium).collect():
        values = sorted(by_store[row.store_id])
        n = len(values)
        assert row.rentals == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_top_films_per_month_margin(spark, medium):
    k = 10
    exact = duck_rows(
        "SELECT CAST(date_trunc('month', r.rental_date) AS DATE), i.film_id, count(DISTINCT r.rental_id)"
        " FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1, 2", medium)
    totals = {}
    counts = {}
    for m, f, n in exact:
        counts.setdefault(m, {})[f] = n
        totals[m] = totals.get(m, 0) + n
    got = {}
    for r in analytics.approx_top_films_per_month(spark, medium, k=k).collect():
        got.setdefault(r.month, {})[r.film_id] = r.rentals
    for m, films in counts.items():
        margin = 0.001 * totals[m]
        reported = got.get(m, {})
        assert len(reported) == min(k, len(films))
        for f, est in reported.items():
            assert films[f] <= est <= films[f] + margin
        kth = sorted(films.values(), reverse=True)[min(k, len(films)) - 1]
        for f, n in films.items():
            if n > kth + margin:
                assert f in reported

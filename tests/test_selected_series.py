"""Dashboard series of many saved city selections."""

from __future__ import annotations

import datetime

from hourcast.operators import ordering, reports


def test_filters_that_select_every_city_share_one_ranking(spark, monkeypatch):
    day = datetime.date(2025, 1, 1)
    daily = [(day + datetime.timedelta(days=d), city, float(d)) for d in range(5) for city in "abcd"]
    filters = [(i, None) for i in range(50)] + [(50, ["b", "d", "b"]), (51, [])]
    ranked = []

    def counted(df, *args, **kwargs):
        ranked.append(df.count())
        return ordering.rank_rows(df, *args, **kwargs)

    monkeypatch.setattr(reports, "rank_rows", counted)
    series = reports.temperature_series(
        spark.createDataFrame(daily, "observation_date date, city_name string, avg_temperature_celsius double"),
        spark.createDataFrame(filters, "filter_id long, city_names array<string>"),
    )
    expected = []
    for filter_id, names in filters:
        rows = sorted((r for r in daily if names is None or r[1] in names), key=lambda r: (-r[0].toordinal(), r[1]))
        expected += [(filter_id, *r, place) for place, r in enumerate(rows, 1)]
    assert sorted(map(tuple, series.collect())) == sorted(expected)
    assert sum(ranked) == len(daily) + 10

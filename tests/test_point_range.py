"""The series of a time range equals the whole series cut to that range."""

from gridfall.plans import layer_queries as lq


def test_range_is_a_cut_of_the_whole_series(spark, odd_dir):
    key = lambda r: (r.point_id, r.layer, r.zoom, r.ts)
    whole = lq.point_series(spark, odd_dir).where("year(ts) = 2012").collect()
    got = lq.point_series_for_range(spark, odd_dir).collect()
    assert got and [key(r) for r in got] == sorted(key(r) for r in got)
    assert {key(r): r.value for r in got} == {key(r): r.value for r in whole} and len(got) == len(whole)
    one = got[0].point_id
    assert lq.point_series_for_range(spark, odd_dir, point_id=one).count() == sum(r.point_id == one for r in got)
    assert lq.point_series_for_range(spark, odd_dir, t0="2012-02-01", t1="2012-01-01").count() == 0

import pytest
from pyspark.sql import functions as F

from tilewise.operators import reports as rep

# (latitude, longitude, zoom, x before wrap, y before wrap, key, clamped key)
POINTS = [
    (0.0, 0.0, 3, 4, 4, "300", None),
    (-50.0, -20.0, 3, 3, 5, "213", None),
    (34.05, -118.25, 3, 1, 3, "023", None),
    (34.05, -118.25, 23, 1438879, 3349578, "02301231113230012013131", None),
    (90.0, 0.0, 3, 4, 0, "100", None),
    (-85.0, 0.0, 3, 4, 7, "322", None),
    (-90.0, 0.0, 3, 4, 8, "100", "322"),
    (0.0, 179.9, 3, 7, 4, "311", None),
    (0.0, 180.0, 3, 8, 4, "200", "311"),
    (0.0, 200.0, 3, 8, 4, "200", None),
    (0.0, -180.0, 3, 0, 4, "200", None),
]


def test_point_vectors(spark):
    df = spark.createDataFrame([(i, p[0], p[1]) for i, p in enumerate(POINTS)], "i int, latitude double, longitude double")
    for i, (lat, lon, z, x, y, key, clamped) in enumerate(POINTS):
        row = df.filter(F.col("i") == i)
        got = rep.with_quadkey(row, z).first()["quad_key"]
        assert got == key, (lat, lon, z)
        xy = rep.with_tile_xy(row, z).first()
        assert (xy["tile_x"], xy["tile_y"]) == (x % (1 << z), y % (1 << z))
        if clamped:
            cxy = rep.with_tile_xy(row, z, edges="clamp").first()
            code = rep.with_morton(spark.createDataFrame([(cxy["tile_x"], cxy["tile_y"])], "x long, y long"), "x", "y", "c")
            assert code.select(F.lpad(F.conv(F.col("c").cast("string"), 10, 4), z, "0")).first()[0] == clamped


def test_null_nan_and_zoom_zero(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0), (1.0, float("nan")), (10.0, 10.0)],
                               "latitude double, longitude double")
    keys = [r["quad_key"] for r in rep.with_quadkey(df, 23).collect()]
    assert keys[:3] == [None, None, None] and len(keys[3]) == 23
    assert rep.with_quadkey(df, 0).collect()[3]["quad_key"] == ""


def test_coarser_key_is_prefix(spark):
    df = spark.range(500).select((F.rand(7) * 170 - 85).alias("latitude"), (F.rand(8) * 360 - 180).alias("longitude"))
    fine = rep.with_quadkey(df, 30, out="k30")
    for z in (1, 12, 23):
        fine = rep.with_quadkey(fine, z, out=f"k{z}")
    for r in fine.collect():
        for z in (1, 12, 23):
            assert r["k30"].startswith(r[f"k{z}"])


NEIGHBOURS = [
    ("213", 2, "left", "212"), ("213", 2, "up", "211"), ("213", 2, "down", "231"),
    ("213", 2, "right", "302"), ("213", 1, "right", "303"), ("213", 0, "down", "013"),
    ("000", 2, "left", "111"), ("000", 2, "up", "222"), ("333", 2, "right", "222"), ("333", 2, "down", "111"),
]


BOXES = [
    ("one", 70, -120, 68, -100, "003", "003"),
    ("rect", 70, -120, 20, -20, "003 012 013 021 023 030 031 032 033", "003 012 021 023 030 032"),
    ("column", 70, -120, 20, -100, "003 021 023", "003 023"),
    ("anti", 70, 170, 50, -170, "002 020 113 131", "113 131"),
]

"""One GeoJSON document read in many pieces, against a JSON parser that reads it whole."""

import json
import random

import pytest

from precinct.sources.geojson import scan_features, scan_geojson

PROPERTIES = "id bigint, name string, note string"


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def collection(rng, n, indent=None):
    """A made-up document with brackets, quotes and escapes in texts, and members that readers don't know."""
    texts = ["plain", 'a "quoted" }], {', "back\\slash\\", "}}}]", "{\"features\":[{", "line\nbreak\ttab", "é世🙂", "", None, "\\\"}"]
    features = []
    for k in range(n):
        feature = {"type": "Feature", "properties": {"id": k, "name": rng.choice(texts), "note": rng.choice(texts), "more": {"deep": [{"x": "}"}, []]}},
                   "geometry": rng.choice([{"type": "Point", "coordinates": [k, 1.5]}, None])}
        features.append(dict(rng.sample(list(feature.items()), 3)))
    members = [("type", "FeatureCollection"), ("features", features), ("crs", {"type": "name", "properties": {"name": "}"}}), ("meta", [{"a": "{"}, {"b": [1]}]),
               ("note", 'not "features": [{')]
    return json.dumps(dict(rng.sample(members, len(members))), indent=indent, ensure_ascii=rng.random() < 0.5), features


@pytest.mark.parametrize("seed", range(4))
def test_features_equal_those_of_a_whole_read(spark, tmp_path, tiny_splits, seed):
    rng, want = random.Random(seed), []
    for k, n in enumerate((40, 0, 1, 25)):
        text, features = collection(rng, n, indent=rng.choice([None, 1]))
        (tmp_path / f"{k}.json").write_text(text + rng.choice(["", "\n"]), encoding="utf-8")
        want += features
    got = [json.loads(r.feature) for r in scan_features(spark, str(tmp_path)).collect()]
    assert sorted(map(json.dumps, got)) == sorted(map(json.dumps, want))
    assert spark.read.option("lineSep", "}").text(str(tmp_path)).rdd.getNumPartitions() > 20

    rows = scan_geojson(spark, str(tmp_path), PROPERTIES).collect()
    named = sorted((r.id, r.name or "", r.note or "", r.geom.xmin if r.geom else -1) for r in rows)
    assert named == sorted((f["properties"]["id"], f["properties"]["name"] or "", f["properties"]["note"] or "",
                            f["geometry"]["coordinates"][0] if f["geometry"] else -1) for f in want)

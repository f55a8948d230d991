import os

from pyspark.sql import functions as F

from precinct.plans import laundering as L
from precinct.sources import tables as T


def _write_pattern_files(spark, base, folder):
    rows = L.pattern_lines(spark, base).orderBy("source_file", "line_no").collect()
    files = {}
    for r in rows:
        files.setdefault(r.source_file, []).append(r.value)
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    return files


def test_text_lines_keep_order_across_splits(spark, medium, tmp_path):
    folder = str(tmp_path / "patterns")
    files = _write_pattern_files(spark, medium, folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        lines = T.scan_text_lines(spark, folder)
        assert lines.select("source_file").count() == sum(len(v) for v in files.values())
        got = {}
        for r in lines.collect():
            got.setdefault(r.source_file, {})[r.line_no] = r.value
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, want in files.items():
        assert [got[name][i] for i in range(1, len(want) + 1)] == want
        assert len(got[name]) == len(want)


def test_parse_from_raw_files_equals_table(spark, medium, tmp_path):
    folder = str(tmp_path / "patterns2")
    _write_pattern_files(spark, medium, folder)
    from_files = L.label_blocks(T.scan_text_lines(spark, folder))
    from_table = L.laundering_rows(spark, medium)
    assert sorted(map(repr, from_files.collect())) == sorted(map(repr, from_table.collect()))


def test_csv_reader_types(spark, tmp_path):
    p = str(tmp_path / "c.csv")
    with open(p, "w") as fh:
        fh.write("a,b,c\n1,x,2.5\n2,\"y,z\",3\n")
    df = T.scan_csv(spark, p)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "string", "double"]
    assert df.where(F.col("a") == 2).first().b == "y,z"


def _png(path, width, height, channels, pixel):
    """Write an 8-bit PNG (colour type grey, RGB or RGBA) with zlib; pixel(r, c) gives its channel values."""
    import struct
    import zlib
    kind = {1: 0, 3: 2, 4: 6}[channels]
    raw = b"".join(b"\x00" + bytes(v for c in range(width) for v in pixel(r, c)) for r in range(height))

    def chunk(tag, data):
        return struct.pack(">I", len(data)) + tag + data + struct.pack(">I", zlib.crc32(tag + data) & 0xFFFFFFFF)

    head = struct.pack(">IIBBBBB", width, height, 8, kind, 0, 0, 0)
    with open(path, "wb") as fh:
        fh.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_sql_over_views(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    out = T.sql_over_views(spark, "WITH t AS (SELECT * FROM a WHERE k > 1) SELECT v FROM t", a=a)
    assert [r.v for r in out.collect()] == ["y"]

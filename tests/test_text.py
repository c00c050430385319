"""Line numbering of raw text files split over many scan partitions."""

from __future__ import annotations

from aerowx.sources.text import numbered_lines


def test_numbering_follows_file_order_across_splits(spark, tmp_dir):
    lines = [f"line {i:05d} " + "x" * (i % 50) for i in range(1, 3001)]
    with open(f"{tmp_dir}/catalog.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = numbered_lines(spark, f"{tmp_dir}/catalog.txt")
        assert df.rdd.getNumPartitions() > 5
        got = sorted((r["line_no"], r["line"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(lines, start=1))


def test_numbering_continues_across_files_in_path_order(spark, tmp_dir):
    import os
    os.makedirs(f"{tmp_dir}/many", exist_ok=True)
    for name, count in (("b.txt", 3), ("a.txt", 2)):
        with open(f"{tmp_dir}/many/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(f"{name}-{i}" for i in range(count)) + "\n")
    got = sorted((r["line_no"], r["line"]) for r in numbered_lines(spark, f"{tmp_dir}/many").collect())
    assert got == [(1, "a.txt-0"), (2, "a.txt-1"), (3, "b.txt-0"), (4, "b.txt-1"), (5, "b.txt-2")]

"""File ingest: JSON lines with corrupt lines set aside, and headered CSV."""

import os

import pytest

from dimforge.plans.lake import read_events_csv
from dimforge.plans.product import read_product_events_json


def test_json_corrupt_lines_are_set_aside(spark, scratch):
    path = os.path.join(scratch, "pe.json")
    # Made-up JSON lines, one of them deliberately broken.
    with open(path, "w") as f:
        f.write('{"product_id": 1, "event_type": "view", "event_timestamp_epoch": 1672531200000}\n')
        f.write('{"product_id": 2, "event_type": "cart", "event_timestamp_epoch": 16725\n')
        f.write('{"product_id": 3, "event_type": "share", "event_timestamp_epoch": 1672531200001,'
                ' "event_location": "x"}\n')
    good, bad = read_product_events_json(spark, path, rejects=os.path.join(scratch, "rejects"))
    assert sorted(r.product_id for r in good.collect()) == [1, 3]
    assert bad.count() == 1
    assert spark.read.json(os.path.join(scratch, "rejects")).count() == 1


def test_csv_keeps_text_and_rejects_bad_ids(spark, scratch):
    hits = os.path.join(scratch, "hits.csv")
    devices = os.path.join(scratch, "devices.csv")
    # Made-up rows: a quoted comma, a trailing space, an empty field.
    with open(hits, "w") as f:
        f.write("url,referrer,user_id,device_id,host,event_time\n")
        f.write('"/a,b",,12,7,h ,2023-01-01 00:00:00\n')
        f.write("/c,,,8,h,\n")
    with open(devices, "w") as f:
        f.write("device_id,browser_type,browser_version_major,browser_version_minor,os_type,"
                "os_version_major,device_type\n7,Corvid ,1,2,Lumen,3,Phone\n")
    rows = sorted(read_events_csv(spark, hits, devices).collect(), key=lambda r: r.url)
    assert rows[0].url == "/a,b" and rows[0].host == "h " and rows[0].browser_type == "Corvid "
    assert rows[0].user_id == 12 and rows[1].user_id is None and rows[1].event_time is None
    with open(hits, "a") as f:
        f.write("/d,,12.5,8,h,2023-01-01 00:00:00\n")
    with pytest.raises(Exception, match="not a whole number"):
        read_events_csv(spark, hits, devices).collect()


def test_csv_fields_with_quotes_and_line_breaks(spark, scratch):
    from dimforge.sources.readers import scan_csv

    path = f"{scratch}/quoted.csv"
    with open(path, "w") as file:  # made up for this test
        file.write('url,host\n"/a?q=""x"",y",one\n"/b\nc",two\n')
    assert [tuple(r) for r in scan_csv(spark, path).collect()] == [('/a?q="x",y', "one"), ("/b\nc", "two")]


def test_csv_without_line_breaks_in_fields_is_split(spark, scratch):
    from dimforge.sources.readers import scan_csv

    path = f"{scratch}/long.csv"
    with open(path, "w") as file:  # made up for this test
        file.write("n\n" + "".join(f"{i}\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        whole, split = scan_csv(spark, path), scan_csv(spark, path, line_breaks=False)
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert whole.count() == split.distinct().count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_only_csv_files_with_line_breaks_in_fields_stay_whole(spark, scratch):
    header = "url,referrer,user_id,device_id,host,event_time\n"
    devices = f"{scratch}/devices.csv"
    os.mkdir(f"{scratch}/hits")
    # Made-up hits; one file has line breaks in fields, also in a line with two quotes.
    with open(f"{scratch}/hits/long 1.csv", "w") as file:
        file.write(header + "".join(f'"/a,{i}","say ""{i}""",{i},7,h,\n' for i in range(5_000)))
    with open(f"{scratch}/hits/broken.csv", "w") as file:
        file.write(header + '"/b\n1",,1,7,h,\n/c"2,"x\ny",2,7,h,\n' + "/d,,3,7,h,\n" * 5_000)
    with open(devices, "w") as file:
        file.write("device_id,browser_type,browser_version_major,browser_version_minor,os_type,"
                   "os_version_major,device_type\n7,Corvid,1,2,Lumen,3,Phone\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = read_events_csv(spark, f"{scratch}/hits", devices)
        assert found.rdd.getNumPartitions() > 5
        rows = sorted(map(tuple, found.collect()), key=repr)
        assert rows == sorted(map(tuple, read_events_csv(spark, f"{scratch}/hits", devices, True).collect()), key=repr)
        assert len(rows) == 10_002 and {("/b\n1", None), ('/c"2', "x\ny"), ("/a,9", 'say "9"')} < {r[:2] for r in rows}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_rerunning_an_ingest_leaves_the_quarantine_unchanged(spark, small_dir, scratch):
    from dimforge.plans import lake

    counts = []
    for _ in range(2):
        lake.web_events_ingest(spark, small_dir, f"{scratch}/typed", f"{scratch}/bad")
        counts.append(spark.read.parquet(f"{scratch}/bad").count())
    assert counts[0] == counts[1] > 0

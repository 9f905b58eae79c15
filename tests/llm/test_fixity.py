from marketlake.llm.fixity import audit, warc_records

SCHEMA = "archive string, offset bigint, record binary, digest string"


def test_audit_finds_exactly_the_damaged_records(spark):
    whole = [(name, i * 70_000, f"record {i}".encode(), "x") for name in ("a", "b", None) for i in range(60)]
    lost, changed, added = whole[3], whole[77], ("c", 5, b"new", "x")
    ours = [row for row in whole if row is not lost]
    ours[ours.index(changed)] = (*changed[:2], b"damaged", "x")
    ours += [added, ("a", 0, b"record 0", "x")]
    found = audit(spark.createDataFrame(ours, SCHEMA), spark.createDataFrame(whole, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("a", 210_000, "missing", None, 8), ("b", 1_190_000, "changed", 7, 9), ("c", 5, "extra", 3, None),
        ("a", 0, "extra", 8, None)], key=str)


def test_equal_and_empty_replicas(spark):
    rows = spark.createDataFrame([("a", 0, None, "x"), ("a", 9, b"", "x")], SCHEMA)
    assert audit(rows, rows).collect() == []
    assert audit(rows.limit(0), rows.limit(0)).collect() == []


def test_records_follow_each_other_in_an_archive(spark):
    pages = [(1, "http://a/é", "<p>é</p>"), (2, None, None), (2, None, None), (None, "u", "x" * 100_000), (70_000, "u", "")]
    records = warc_records(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    for archive in {r.archive for r in records}:
        at = 0
        for r in sorted((r for r in records if r.archive == archive), key=lambda r: r.offset):
            head, _, body = bytes(r.record).partition(b"\r\n\r\n")
            assert r.offset == at and head.startswith(b"WARC/1.1\r\n")
            assert body[:-4] == body[:int(head.rsplit(b" ", 1)[1])]
            at += len(r.record)

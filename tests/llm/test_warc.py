import glob
import gzip
import hashlib
import io

import pytest

from tidewater.llm.warc import assemble_captures, parse_archive, read_records, write_archives

# Invented pages; the second holds what looks like the end of a record.
LONG = "<p>" + "text é " * 40
TRAP = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" + "b" * 100
PAGES = [(3, "http://a/3", LONG), (1, "http://a/1", LONG), (2, "http://b/\r\n2", TRAP), (4, None, None), (5, "http://a/5", "short"), (6, "http://a/6", "short"), (None, "http://a/n", LONG), (7, "u", ""), (7, "u", "")]


def test_round_trip(spark, tmp_dir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS id", "2 AS uri", "3 AS payload", "4 AS sha").repartition(3)
    write_archives(pages, f"{tmp_dir}/archives")
    captures = {r.metadata[0].fields.get("key"): r for r in assemble_captures(read_records(spark, f"{tmp_dir}/archives")).collect()}
    assert set(captures) == {"1", "2", "3", "4", "5", "6", "7", None}
    kinds = {key: r.response.record_type for key, r in captures.items()}
    assert {key for key, kind in kinds.items() if kind == "revisit"} == {"3", None}
    for page_id, _, html in PAGES:
        found = captures[None if page_id is None else str(page_id)]
        assert found.response.payload_digest == hashlib.sha256((html or "").encode()).hexdigest()
        assert len(found.requests) == len(found.metadata) == 1
        if found.response.record_type == "response":
            assert bytes(found.response.payload).decode() == (html or "")
        else:
            assert found.response.refers_to == captures["1"].record_id


def test_archives_are_well_formed(spark, tmp_dir):
    write_archives(spark.createDataFrame(PAGES[:3], "page_id long, url string, html string").coalesce(1), f"{tmp_dir}/one")
    (path,) = glob.glob(f"{tmp_dir}/one/*.gz")
    records = list(parse_archive(io.BytesIO(gzip.open(path).read())))
    assert [r["record_type"] for r in records].count("request") == 3 and len(records) == 9
    with pytest.raises(ValueError):
        list(parse_archive(io.BytesIO(gzip.open(path).read()[:-200])))


def test_large_pages_get_archives_of_their_own(spark, tmp_dir):
    pages = [(i, f"http://a/{i}", f"{i} " * size) for i, size in enumerate([10, 20, 30_000, 40_000, 600_000, 700_000])]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{tmp_dir}/sizes")
    archives = [list(parse_archive(io.BytesIO(gzip.open(path).read()))) for path in glob.glob(f"{tmp_dir}/sizes/*.gz")]
    assert sorted(len(records) for records in archives) == [3, 3, 6, 6]
    found = {r.response.payload_digest for r in assemble_captures(read_records(spark, f"{tmp_dir}/sizes")).collect()}
    assert found == {hashlib.sha256(html.encode()).hexdigest() for _, _, html in pages}


def test_empty_table_and_links_from_the_capture(spark, tmp_dir):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_dir}/none")
    assert assemble_captures(read_records(spark, f"{tmp_dir}/none")).count() == 0
    records = [("r", "response", ["q"]), ("q", "request", []), ("lost", "request", ["x"]), ("alone", "resource", [])]
    rows = spark.createDataFrame([(i, kind, "u", links, None, {}, None, 0, "") for i, kind, links in records], "record_id string, record_type string, uri string, concurrent_to array<string>, refers_to string, fields map<string,string>, payload binary, payload_bytes long, payload_digest string")
    found = {r.record_id: [x.record_id for x in r.requests] for r in assemble_captures(rows).collect()}
    assert found == {"r": ["q"], "alone": []}

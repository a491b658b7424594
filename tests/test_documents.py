"""JSON documents landed as files and loaded into one table."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tidewater.plans.loads import landed_documents
from tidewater.sources.files import read_document_files, write_document_files


def plain_documents(root):
    for kind, table in (("matches", "match_feed"), ("standings", "standings_feed")):
        bodies = {r["poll_id"]: r["body"] for r in pq.read_table(f"{root}/{table}.parquet").to_pylist() if r["body"] is not None}
        for poll, body in bodies.items():
            try:
                value = json.loads(body, parse_float=Decimal)
            except ValueError:
                continue
            found = value.get(kind) if isinstance(value, dict) else None
            for at, document in enumerate(found if isinstance(found, list) else value if isinstance(value, list) else [value]):
                own = document.get("id") if isinstance(document, dict) else None
                yield kind, poll, at, own if isinstance(own, int) else None, json.dumps(document, sort_keys=True, default=str)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_document_is_loaded(spark, data_root, tables):
    rows = landed_documents(spark, f"{data_root}/{tables}").collect()
    found = [(r.kind, r.poll_id, r.position, r.document_id, json.dumps(json.loads(r.raw_data, parse_float=Decimal), sort_keys=True, default=str)) for r in rows]
    assert len(found) > 50 and sorted(found, key=str) == sorted(plain_documents(f"{data_root}/{tables}"), key=str)


def test_odd_files(spark, tmp_dir):
    """Made-up files: lists, single values, and some that aren't JSON."""
    texts = ['[{"a": 1},\n null, {"a": 1}]', " \n[ ]", '{"a":\n [1]}', "3", "", "[1", '{"a": 1} x', "null", '[[1, 2]]']
    write_document_files(spark.createDataFrame(list(enumerate(texts)), "number int, value string"), f"{tmp_dir}/files", ["number"])
    rows = read_document_files(spark, f"{tmp_dir}/files").selectExpr("number", "position", "coalesce(to_json(document), 'null')").collect()
    assert sorted(map(tuple, rows)) == [(0, 0, '{"a":1}'), (0, 1, "null"), (0, 2, '{"a":1}'), (2, 0, '{"a":[1]}'), (3, 0, "3"), (7, 0, "null"), (8, 0, "[1,2]")]

from __future__ import annotations

import hashlib
import zipfile

import pytest

from clickflow.llm.web_archive import INDEX, RECORDS, archived_pages, locate_records, read_archives, write_archives
from clickflow.session import new_run_dir


def plain(rows):
    first = {}
    for page_id, html in rows:
        data = (html or "").encode()
        if len(data) >= 100:
            first[data] = min(page_id, first.get(data, page_id))
    for page_id, html in rows:
        data = (html or "").encode()
        to = first.get(data, page_id)
        kind = "response" if to == page_id else "revisit"
        yield page_id, len(data), hashlib.sha256(data).hexdigest(), kind, to if to != page_id else None


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_pages_match_a_plain_computation(spark, data_root, size):
    rows = spark.read.parquet(f"{data_root}/{size}/pages.parquet").select("page_id", "html").collect()
    key = lambda r: (r[0], str(r[1:]))
    assert sorted(map(tuple, archived_pages(spark, f"{data_root}/{size}").collect()), key=key) == sorted(plain(rows), key=key)


def test_payloads_survive_and_equal_ones_are_stored_once(spark):
    big, small = "<p>\r\n\r\nWARC/1.1\r\n é</p>" * 20, "x" * 99
    rows = [(3, "http://a/\nb", big), (1, None, big), (2, "u", small), (4, "u", small), (5, "", None), (None, "n", big), (None, "n", "")]
    archives = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), new_run_dir(spark, "zip"))
    found = {(r["page_id"], r["payload_bytes"]): r for r in read_archives(archives).collect()}
    assert len(found) == 7
    assert bytes(found[1, len(big.encode())]["payload"]).decode() == big
    revisit = found[3, len(big.encode())]
    assert (revisit["payload"], revisit["refers_to"], revisit["url"]) == (None, 1, "http://a/%0Ab")
    assert found[4, 99]["record_type"] == found[2, 99]["record_type"] == "response"
    with zipfile.ZipFile(archives.where("n_records > 0").first()["archive"].removeprefix("file:")) as packed:
        assert packed.namelist() == [RECORDS, INDEX] and packed.testzip() is None


def test_short_stretches_split_an_archive(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")
    archives = write_archives(pages.coalesce(1), new_run_dir(spark, "zip"))
    assert locate_records(archives, stretch_bytes=1).count() == pages.count()


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(pages, new_run_dir(spark, "zip"))).collect() == []

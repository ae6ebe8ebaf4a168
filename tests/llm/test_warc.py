"""Round trips through archives."""

import gzip
import os

from ledgerflow.llm import warc


def test_pages_survive_the_round_trip(spark, scratch):
    rows = [(i, f"http://a.example/{i}?x= é\r\n", ["same", f"page {i} \r\n\r\n é", None, ""][i % 4]) for i in range(60)]
    rows += [(61, None, "x" * 3_000_000), (7, "u", "page 7 \r\n\r\n é"), (None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    captured = warc.capture(pages, f"{scratch}/raw", roll_bytes=2000)
    archives = captured.select("archive").distinct()
    assert archives.count() > 3
    one = f"{scratch}/raw/{archives.first().archive}"
    assert len(list(warc.records(iter([gzip.open(one).read()])))) > 0
    revisits = warc.repeated_payloads(captured, "bigint")
    new = warc.normalise(archives, f"file:{scratch}/raw", f"{scratch}/new", revisits)
    got = [r.asDict() for r in warc.read_pages(new, f"file://{scratch}/new").collect()]
    assert len(got) == len(rows)
    largest = {}
    for i, _, html in rows:
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    want = []
    for i, _, html in rows:
        payload = (html or "").encode()
        kept = largest[html or ""] == i
        want.append((str(i) if i is not None else None, payload if kept else None, len(payload), warc.payload_digest(payload), "response" if kept else "revisit", None if kept else str(largest[html or ""])))
    assert sorted(map(str, (tuple(r.values()) for r in got))) == sorted(map(str, want))
    names = [n for n in os.listdir(f"{scratch}/new") if n.endswith(".gz")]
    assert all(b"WARC/1.1" in gzip.open(f"{scratch}/new/{n}").read() for n in names)


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    captured = warc.capture(pages, f"{scratch}/raw")
    new = warc.normalise(captured.select("archive"), f"{scratch}/raw", f"{scratch}/new", warc.repeated_payloads(captured, "bigint"))
    assert warc.read_pages(new, f"{scratch}/new").count() == 0

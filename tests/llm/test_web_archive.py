"""Archives hold every page, read back exactly, and come out the same every time."""

import gzip
import os

from pyarrow import fs

from tripyard.llm.web_archive import payload_digest, read_archives, records_of, write_archives


def made_up_pages():
    """Invented pages with equal, empty and null payloads and an address with a line break."""
    rows = [(i * 3, f"http://example.com/{i}", f"<p>{i % 40}</p>" * (i % 7)) for i in range(200)]
    return rows + [(1000, None, None), (1001, "http://example.com/a\r\nb c", "é" * 50_000), (None, "x", "no id"), (1002, "x", "no id")]


def test_round_trip_and_same_bytes(spark, scratch_dir):
    pages = spark.createDataFrame([(i, u, h, 0) for i, u, h in made_up_pages()], "page_id long, url string, html string, kind int")
    contents = []
    for n, parts in enumerate((1, 6)):
        root = f"file://{scratch_dir}/{n}"
        os.mkdir(f"{scratch_dir}/{n}")
        manifest = write_archives(pages.repartition(parts), root, pages_per_shard=60, file_bytes=3000).collect()
        assert sum(r.records for r in manifest) == len(made_up_pages()) and len(manifest) > 4
        contents.append({r.file: open(f"{scratch_dir}/{n}/{r.file}", "rb").read() for r in manifest})
    assert contents[0] == contents[1]

    largest = {}
    for i, _, html in made_up_pages():
        largest[html or ""] = max(largest.get(html or "", -1), -1 if i is None else i)
    got = {r.page_id: tuple(r)[1:] for r in read_archives(spark, root).collect()}
    for i, _, html in made_up_pages():
        payload, first = (html or "").encode(), largest[html or ""]
        kind = ("response", None) if i == first else ("revisit", first)
        assert got[i] == (len(payload), payload_digest(payload), *kind)


def test_hashed_page_ids(spark, scratch_dir):
    ids = [-(2**63), 2**63 - 1, 0, 5, None]
    pages = spark.createDataFrame([(i, "http://example.com/", f"<p>{i}</p>") for i in ids], "page_id long, url string, html string")
    write_archives(pages, f"file://{scratch_dir}", pages_per_shard=2)
    found = read_archives(spark, f"file://{scratch_dir}")
    assert {r.page_id for r in found.collect()} == set(ids)


def test_other_tools_can_read_the_files(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://example.com/", "<p>hello</p>")], "page_id long, url string, html string")
    name = write_archives(pages, f"file://{scratch_dir}").first().file
    text = gzip.open(f"{scratch_dir}/{name}").read()
    assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"<p>hello</p>\r\n\r\n")
    with fs.LocalFileSystem().open_input_stream(f"{scratch_dir}/{name}", compression=None) as stream:
        assert len(list(records_of(stream))) == 1


def test_empty_table(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, f"file://{scratch_dir}")
    assert read_archives(spark, f"file://{scratch_dir}").count() == 0

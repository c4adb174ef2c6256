import base64
import collections
import gzip
import hashlib
import itertools
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from plylake.llm import capture_index, queries, warc
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import at, local, rows, read_rows

PAGES_SCHEMA = "page_id bigint, url string, html string, fetched_at timestamp"
REPORT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(pages: list[tuple]) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    canonical_ids = {
        payload: n for n, payload in sorted(x for x in payloads if x[0] is not None)
    }
    records = []
    for page_id, payload in payloads:
        is_response = page_id in (None, canonical_ids[payload])
        type_and_ref = (
            ("response", None) if is_response else ("revisit", canonical_ids[payload])
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records.append((page_id, len(payload), digest, *type_and_ref))
    return rows(records)


def archived(spark, pages: list[tuple], output_dir, **options):
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA))
    return warc.write_archives(
        pages_df, str(output_dir), F.col("fetched_at"), **options
    )


def test_edge_case_pages_round_trip_exactly(spark, tmp_path):
    # Synthetic payload that mimics the start of another WARC record.
    fake_header = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    htmls = [
        (1, None),
        (2, ""),
        (3, fake_header),
        (9, fake_header),
        (9, fake_header),
        (4, fake_header),
        (4, "other"),
    ]
    htmls += [(None, fake_header), (5, random_text(500_000, 1))]
    urls = itertools.cycle(
        [None, "http://a.org/é x\r\nWARC-Type: info", "http://b.org/"]
    )
    pages = [(n, next(urls), html, at(90) if n == 5 else None) for n, html in htmls]
    archives_df = archived(spark, pages, tmp_path, file_bytes=600)
    records = warc.read_archives(archives_df).toArrow()
    assert rows(records, *REPORT_COLUMNS) == expected_records(htmls)
    assert set(records["payload"].to_pylist()) == {
        None,
        *((x or "").encode() for _, x in htmls),
    }
    assert set(records["date"].to_pylist()) == {
        "1970-01-01T00:00:00Z",
        "2025-01-01T01:30:00Z",
    }
    assert (
        "http://a.org/%C3%A9%20x%0D%0AWARC-Type:%20info" in records["url"].to_pylist()
    )
    for record in records.to_pylist():
        record_at_offset = warc.read_record(
            record["file"], record["offset"], record["length"]
        )
        assert record_at_offset.items() <= record.items()
    for file, _, size in rows(archives_df):
        content = local(file).read_bytes()
        assert len(content) == size and gzip.decompress(content).startswith(
            b"WARC/1.1\r\n"
        )


def test_small_payloads_skip_deduplication_and_truncated_archive_raises(
    spark, tmp_path
):
    pages = [(n, "http://a.org/", "ab" if n < 2 else "abc", None) for n in range(4)]
    archives_df = archived(spark, pages, tmp_path, min_revisit_bytes=3)
    assert rows(warc.read_archives(archives_df).where("refers_to = 3"), "page_id") == [
        (2,)
    ]
    assert (
        warc.read_archives(archives_df).where("record_type = 'response'").count() == 3
    )
    file = local(archives_df.first().file)
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(PythonException, match="middle of a record"):
        warc.read_archives(archives_df).count()


@given(st.lists(st.lists(st.text("abc", max_size=3)).map(sorted), max_size=13))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(capture_index.loser_tree_merge(runs)) == sorted(itertools.chain(*runs))


def test_external_merge_sort_orders_lines_and_balances_skewed_key(spark):
    rng = random.Random(1)
    lines = [
        f"{'hot' if n % 2 else random_text(1, n)} {rng.randrange(5000)}"
        for n in range(20_000)
    ]
    lines += ["tie"] * 900
    lines_df = spark.createDataFrame(
        [(line,) for line in lines], "line string"
    ).repartition(3)
    merged = rows(capture_index.external_merge_sort(lines_df, parts=5, run_lines=4000))
    assert [line for *_, line in merged] == sorted(lines)
    assert max(collections.Counter(part for part, *_ in merged).values()) < 0.35 * len(
        lines
    )


def test_merges_thousands_of_runs_with_fixed_fan_in(spark, monkeypatch):
    original_merge_pass = capture_index._longer_runs
    run_counts = []

    def spy_merge_pass(*args):
        blocks_df = original_merge_pass(*args)
        run_counts.append(blocks_df.select("run").distinct().count())
        return blocks_df

    monkeypatch.setattr(capture_index, "_longer_runs", spy_merge_pass)
    lines_df = spark.range(15_000, numPartitions=4).selectExpr(
        "string(hash(id) % 900) AS line"
    )
    merged = rows(
        capture_index.external_merge_sort(lines_df, parts=3, run_lines=3, fan_in=20)
    )
    assert [(line,) for *_, line in merged] == rows(lines_df)
    assert run_counts == [250, 13]


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Example.org:443/A/b/?z=1&a=2#top": "org,example)/a/b?a=2&z=1",
        "http://m.example.org:8080": "org,example,m:8080)/",
        "example.org/a b?": "org,example)/a%20b",
        None: ")/",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert (
        dict(
            rows(
                urls_df.select("url", capture_index.url_key(F.col("url")).alias("key"))
            )
        )
        == expected_keys
    )


def test_capture_histories_are_chronological_across_partitions(spark, tmp_path):
    minutes = random.Random(2).sample(range(10_000), 300)
    hosts = ["a", "hot", "hot", "hot", "z"]
    pages = [
        (n, f"http://{hosts[n % 5]}.org/", str(n % 7), at(x))
        for n, x in enumerate(minutes)
    ]
    records_df = warc.read_archives(archived(spark, pages, tmp_path))
    index_df = capture_index.build_capture_histories(records_df, parts=9)
    actual = rows(index_df, "position", "capture_number", "page_id")
    histories = itertools.groupby(
        sorted(pages, key=lambda x: (x[1], x[3])), lambda x: x[1]
    )
    expected = [
        (number, page[0]) for _, group in histories for number, page in enumerate(group)
    ]
    assert actual == [(position, *capture) for position, capture in enumerate(expected)]


def test_capture_index_query_reports_every_page(spark, medium_dir):
    pages = [(row["page_id"], row["html"]) for row in read_rows(medium_dir, "pages")]
    assert rows(
        queries.warc_capture_index(spark, medium_dir), *REPORT_COLUMNS
    ) == expected_records(pages)

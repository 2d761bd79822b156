import hashlib
from collections import Counter
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException

from kerbstone.llm.warc import (
    ArchiveLayout,
    read_archive,
    read_index,
    read_pages,
    write_archive,
)
from tests.llm.support import (
    random_text,
    collect_row_counts,
    table,
    with_clashing_columns,
)

SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = ArchiveLayout(frame_bytes=2_000, bundle_bytes=9_000)
# Synthetic pages, including a payload that mimics a WARC record and a URL that attempts header injection.
PAGES = [
    (page_id, f"https://example.org/{page_id}", random_text(page_id, 40 + page_id))
    for page_id in range(10, 70)
] + [
    (
        1,
        "https://example.org/a b\r\nWARC-Type: revisit",
        "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n漢",
    ),
    (2, None, None),
    (3, "", random_text(3, 300_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    pages_df = with_clashing_columns(table(spark, PAGES, SCHEMA)).coalesce(2)
    write_archive(
        pages_df,
        str(archive_dir),
        captured=datetime(2020, 1, 2, tzinfo=timezone.utc),
        layout=SMALL_LAYOUT,
    )
    return archive_dir


def test_pages_round_trip(spark, archive):
    records = {row.page_id: row for row in read_archive(spark, str(archive)).collect()}
    assert len(records) == len(PAGES)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record = records[page_id]
        assert (record.payload, record.payload_bytes, record.record_type) == (
            payload,
            len(payload),
            "response",
        )
        assert record.payload_digest == hashlib.sha256(payload).hexdigest()
    urls = [records[page_id].url for page_id in (1, 2, 3, 10)]
    assert urls == [
        "https://example.org/a%20b%0D%0AWARC-Type:%20revisit",
        None,
        None,
        "https://example.org/10",
    ]


def test_bundles_are_standard_zstd_compressed_warc_files(archive):
    bundles = list((archive / "bundles").iterdir())
    assert len(bundles) > 2
    for bundle in bundles:
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        assert content.startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        ) and content.endswith(b"\r\n\r\n")
        assert b"WARC-Date: 2020-01-02T00:00:00Z\r\n" in content
        assert bundle.read_bytes().endswith(bytes.fromhex("00b1ea928f"))


def test_record_lookup_skips_unrelated_frames(spark, tmp_path):
    write_archive(
        table(spark, PAGES[:60], SCHEMA).coalesce(1),
        str(tmp_path),
        layout=ArchiveLayout(frame_bytes=2_000),
    )
    record_ids_df = table(
        spark,
        read_archive(spark, str(tmp_path)).where("page_id = 69").collect(),
        "record_id string",
    )
    assert (
        read_index(spark, str(tmp_path)).join(record_ids_df, "record_id").first().frame
        > 10
    )

    # Deliberately corrupt only the first frame.
    (bundle,) = (tmp_path / "bundles").iterdir()
    bundle.write_bytes(bundle.read_bytes()[:50] + bytes(50) + bundle.read_bytes()[100:])
    assert collect_row_counts(
        read_archive(spark, str(tmp_path), record_ids_df), "page_id", "payload"
    ) == {(69, PAGES[59][2].encode()): 1}
    with pytest.raises(PythonException):
        read_archive(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("route", ["spark", "nothing_is_small"])
def test_revisit_records_handle_null_ids_and_duplicate_rows(
    spark, tmp_path, route, request
):
    request.getfixturevalue(route)
    long_html, short_html = "é" * 50, "x" * 99
    rows = [
        (None, long_html),
        (5, long_html),
        (5, long_html),
        (8, long_html),
        (8, long_html),
        (1, short_html),
        (2, short_html),
    ]
    write_archive(
        table(spark, [(page_id, None, html) for page_id, html in rows], SCHEMA),
        str(tmp_path),
    )
    expected = [
        (None, 100, "revisit", 5),
        (1, 99, "response", None),
        (2, 99, "response", None),
    ]
    expected += [(5, 100, "response", None), (8, 100, "revisit", 5)] * 2
    records_df = read_archive(spark, str(tmp_path))
    assert collect_row_counts(
        records_df, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == Counter(expected)
    original = records_df.where("page_id = 5").first()
    revisits = collect_row_counts(
        records_df.where("record_type = 'revisit'"),
        "refers_to_record",
        "payload_digest",
        "payload",
    )
    assert revisits == {(original.record_id, original.payload_digest, None): 3}


@pytest.mark.parametrize("route", ["spark", "nothing_is_small"])
def test_read_pages_resolves_revisits_to_response_payloads(
    spark, tmp_path, route, request
):
    request.getfixturevalue(route)
    common_html = "é" * 50
    rare_html = random_text(1, 100)
    rows = [
        (None, common_html),
        (1, common_html),
        (1, common_html),
        (2, rare_html),
        (3, rare_html),
        (3, rare_html),
        (4, None),
        (5, random_text(5, 100)),
    ]
    rows += [(page_id, common_html) for page_id in range(10, 40)]
    archive_dir = str(tmp_path)
    write_archive(
        table(spark, [(page_id, None, html) for page_id, html in rows], SCHEMA),
        archive_dir,
        layout=SMALL_LAYOUT,
    )
    expected = Counter((page_id, (html or "").encode()) for page_id, html in rows)
    assert (
        collect_row_counts(read_pages(spark, archive_dir), "page_id", "payload")
        == expected
    )
    selected_df = read_pages(
        spark, archive_dir, read_archive(spark, archive_dir).where("page_id = 3")
    )
    assert collect_row_counts(selected_df, "page_id", "record_type", "payload") == {
        (3, "revisit", rare_html.encode()): 2
    }


def test_task_retry_after_partial_write_does_not_lose_or_duplicate_records(
    spark, tmp_path
):
    class FailOnThirdBundleLayout:
        frame_bytes, level = SMALL_LAYOUT.frame_bytes, SMALL_LAYOUT.level

        @property
        def bundle_bytes(self):
            if (
                TaskContext.get().attemptNumber() == 0
                and len(list(tmp_path.glob("bundles/*"))) == 3
            ):
                raise OSError("A failure made up for the test")
            return SMALL_LAYOUT.bundle_bytes

    write_archive(
        table(spark, PAGES[:60], SCHEMA).coalesce(1),
        str(tmp_path),
        layout=FailOnThirdBundleLayout(),
    )
    indexed_bundles = {
        bundle
        for (bundle,) in collect_row_counts(read_index(spark, str(tmp_path)), "bundle")
    }
    assert (
        len({bundle.name for bundle in tmp_path.glob("bundles/*")} - indexed_bundles)
        == 3
    )
    expected = {(page_id, html.encode()): 1 for page_id, _, html in PAGES[:60]}
    assert (
        collect_row_counts(read_archive(spark, str(tmp_path)), "page_id", "payload")
        == expected
    )


def test_ignores_orphaned_bundles_and_refuses_to_overwrite_archive(spark, tmp_path):
    pages_df = table(spark, PAGES[:3], SCHEMA)
    write_archive(pages_df, str(tmp_path))
    (tmp_path / "bundles" / "abandoned.warc.zst").write_bytes(b"half a fra")
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(pages_df, str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 3


def test_handles_empty_input(spark, tmp_path):
    write_archive(table(spark, [], SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []
    assert read_pages(spark, str(tmp_path)).collect() == []

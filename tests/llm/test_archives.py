import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from emporium.llm import archives


def arc_header(version, fields, origin="test"):
    about = f"{version} 0 {origin}\n{fields}\n"
    return f"filedesc://a.arc 0.0.0.0 20010102030405 text/plain {len(about)}\n{about}\n".encode()


def http(body, page=1):
    return b"HTTP/1.0 200 OK\r\nX-Page-Id: %d\r\n\r\n" % page + body


# Archives made up for this test: binary payloads, line ends inside, a URL with a space, a broken
# line, equal payloads, a record of another protocol and one that is cut off.
BINARY = bytes(range(256)) * 3 + b"\r\n\r\nWARC/1.0\r\nx\n\n"


def write_archives(folder):
    one = arc_header("1", "URL IP-address Archive-date Content-type Archive-length")
    for url, body in ((b"http://a.b/x y", http(BINARY, 3)), (b"http://a.b/2", http(b"", 1)), (b"dns:a.b", b"a.b. 60 IN A 192.0.2.7\n")):
        one += b"%s 192.0.2.7 20010102030405 text/html %d\n%s\n" % (url, len(body), body)
    one += b"not a header\n"
    two = arc_header("2", "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length")
    for url, body in ((b"http://a.b/copy", http(BINARY, 2)), (b"http://a.b/empty", http(b"", 4))):
        two += b"%s 0.0.0.0 20020102030405 text/html 200 - - 17 a.arc %d\n%s\n" % (url, len(body), body)
    two += b"http://a.b/cut 192.0.2.7 20030102030405 text/html 200 - - 17 a.arc 5000\n" + http(b"short\n", 9)
    for name, content in (("one", one), ("two", two)):
        # Several gzip members in one file, as archives usually have.
        (folder / f"{name}.arc.gz").write_bytes(gzip.compress(content[:700]) + gzip.compress(content[700:]))


def digest(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def test_conversion_keeps_every_payload(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    write_archives(tmp_path / "arc")
    page = archives.http_field(F.col("http"), "X-Page-Id").cast("long")
    records = archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), order=lambda _: page)
    rows = {r["url"]: r for r in records.collect()}
    assert {u: r["record_type"] for u, r in rows.items()} == {
        "http://a.b/x y": "revisit", "http://a.b/2": "response", "dns:a.b": "resource",
        "http://a.b/copy": "response", "http://a.b/empty": "revisit", "http://a.b/cut": "response",
    }
    assert rows["http://a.b/copy"]["payload"] == BINARY
    assert rows["dns:a.b"]["payload"] == b"a.b. 60 IN A 192.0.2.7\n"
    assert rows["http://a.b/cut"]["payload"].startswith(b"short")
    assert rows["http://a.b/x y"]["refers_to"] == rows["http://a.b/copy"]["record_id"]
    assert rows["http://a.b/x y"]["date"] == "2001-01-02T03:04:05Z"
    assert all(r["intact"] in (None, True) for r in rows.values())
    named = {r["name"]: r for r in archives.resolve_revisits(records, page).collect()}
    assert named[3]["refers_to"] == 2 and named[3]["payload_bytes"] == len(BINARY) and named[3]["payload_digest"] == digest(BINARY)
    assert named[4]["refers_to"] == 1 and named[4]["payload_bytes"] == 0 and named[4]["payload_digest"] == digest(b"")


def test_header_fields_by_version():
    for version, extra in (("1", ""), ("2", " 200 - - 0 f")):
        content = arc_header(version, "fields") + f"http://x/ 1.2.3.4 20200101000000 text/plain{extra} 3\na\nb\n".encode()
        stream = archives.ArchiveStream(iter(content.split(b"\n")))
        (row,) = archives.arc_records("f", stream)
        assert row[1:8] == ("http://x/", "1.2.3.4", "20200101000000", "text/plain", False, b"", b"a\nb")


def test_odd_headers_keep_their_records():
    # Made up for this test: a media type with a parameter, short dates and a URL with a space.
    lines = [
        ("1", "http://x/ 1.2.3.4 200101020304 text/html; charset=utf-8 3", "20010102030400", "text/html; charset=utf-8"),
        ("2", "http://x/a b 1.2.3.4 2001 text/html; charset=utf-8 200 - - 0 f 3", "20010101000000", "text/html; charset=utf-8"),
        ("1", "http://x/ ::1 20010102030405  3", "20010102030405", ""),
    ]
    for version, line, date, mime in lines:
        content = arc_header(version, "fields") + f"{line}\na\nb\n".encode()
        (row,) = archives.arc_records("f", archives.ArchiveStream(iter(content.split(b"\n"))))
        assert row[3:5] == (date, mime) and row[7] == b"a\nb"


def test_files_of_one_name_keep_their_records_apart(spark, tmp_path):
    content = arc_header("1", "fields") + b"http://x/ 1.2.3.4 20010102030405 text/plain 3\na\nb\n"
    for folder in ("p", "q"):
        (tmp_path / "arc" / folder).mkdir(parents=True)
        (tmp_path / "arc" / folder / "one.arc.gz").write_bytes(gzip.compress(content))
    records = archives.convert_arc(spark, str(tmp_path / "arc" / "*"), str(tmp_path / "warc"))
    assert sorted(r["record_type"] for r in records.collect()) == ["resource", "revisit"]
    assert archives.resolve_revisits(records, F.col("url")).count() == 2

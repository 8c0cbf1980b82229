import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from spendmap.llm.web_archives import convert_archives, open_archive, read_archives, read_captures

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
HEAD = b"HTTP/1.1 200 OK\r\nServer: made-up\r\n\r\n"
LONG = b"the same made-up page " * 20
LOOKS_LIKE_HEADER = b"x\n\nhttp://fake/ 1.2.3.4 20000101000000 text/html 5\nabcde\n"


def arc_file(version, captures, name="test.arc"):
    """An ARC file of made-up captures: (uri, date, type, content)."""
    fields = V1 if version == 1 else V2
    block = f"{version} 0 Tests\n{fields}\n\n".encode()
    data = f"filedesc://{name} 0.0.0.0 20010203040506 text/plain {len(block)}\n".encode() + block
    for uri, date, mime, content in captures:
        middle = "" if version == 1 else f" 200 abc - {len(data)} {name}"
        data += f"{uri} 192.0.2.7 {date} {mime}{middle} {len(content)}\n".encode() + content + b"\n"
    return data


def captures_of(data):
    return list(read_captures(open_archive(pa.py_buffer(data))))


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("packed", [False, True])
def test_declared_lengths_decide(version, packed):
    rows = [
        ("http://a/ with blank", "20020304050607", "text/html; charset=utf-8", HEAD + LOOKS_LIKE_HEADER),
        ("http://b/", "20020304050608", "text/html", b""),
        ("dns:c", "20020304", "text/dns", bytes(range(256))),
    ]
    data = arc_file(version, rows)
    found = captures_of(gzip.compress(data[:400]) + gzip.compress(data[400:]) if packed else data)
    assert [c.kind for c in found] == ["filedesc"] + ["capture"] * 3
    assert [(c.uri, c.mime, c.content) for c in found[1:]] == [(u, m, c) for u, _, m, c in rows]
    assert [c.date for c in found[1:]] == ["2002-03-04T05:06:07Z", "2002-03-04T05:06:08Z", "2002-03-04T00:00:00Z"]


def test_damaged_archives_keep_what_can_be_read():
    good = [("http://a/", "20020304050607", "text/html", HEAD + LONG)] * 2
    data = arc_file(1, good)
    second = data.rindex(b"http://a/")
    noisy = captures_of(data[:second] + b"?? lost bytes\n" + data[second:])
    assert [c.kind for c in noisy] == ["filedesc", "capture", "damaged", "capture"]
    assert noisy[2].content == b"?? lost bytes\n"
    cut = captures_of(data[:-50])
    assert [c.truncated for c in cut] == [False, False, True]
    broken = captures_of(gzip.compress(data)[:-60])
    assert [c.kind for c in broken][0] == "filedesc" and broken[-1].kind == "damaged"
    assert captures_of(b"") == []
    assert [c.kind for c in captures_of(b"no archive at all\n")] == ["damaged"]


def test_conversion_keeps_every_payload(spark, tmp_path):
    rng = random.Random(3)
    source = tmp_path / "arc"
    source.mkdir()
    payloads = [LONG, LONG + b"!", b"short", b"", LOOKS_LIKE_HEADER, b"\r\n\r\nWARC/1.0\r\n" * 20, rng.randbytes(3000)]
    captured = []
    for k in range(6):
        rows = []
        for i in range(12):
            payload = payloads[rng.randrange(len(payloads))]
            uri, date = f"http://host/{k}/{i}", f"2003010{k + 1}0000{i:02d}"
            rows.append((uri, date, "text/html", (HEAD if i % 4 else b"") + payload))
            captured.append((date, uri, payload))
        data = arc_file(k % 2 + 1, rows, f"{k}.arc")
        (source / f"{k}.arc").write_bytes(gzip.compress(data) if k % 3 else data)
    convert_archives(spark, str(source), str(tmp_path / "warc"))
    records = read_archives(spark, str(tmp_path / "warc")).collect()
    again = tmp_path / "again"
    convert_archives(spark, str(source), str(again))
    assert {r.record_id for r in records} == {r.record_id for r in read_archives(spark, str(again)).collect()}

    by_uri = {r.uri: r for r in records if r.uri}
    by_id = {r.record_id: r for r in records}
    assert len(by_id) == len(records) == 6 + 72
    first = {}
    for date, uri, payload in sorted(captured):
        record = by_uri[uri]
        assert record.payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
        if len(payload) >= 100 and payload in first:
            assert record.record_type == "revisit" and record.payload is None
            assert by_id[record.refers_to].uri == first[payload]
        else:
            assert record.record_type == ("resource" if uri.rsplit("/", 1)[1] in ("0", "4", "8") else "response")
            assert bytes(record.payload) == payload and record.refers_to is None
            first[payload] = uri


def test_empty_folder(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert read_archives(spark, str(tmp_path / "warc")).collect() == []

import random

from kinword.sources.raw_text import scan_lines, scan_lines_with_errors


def _python_lines(raw: bytes):
    """Brute-force text-reader semantics, for comparison."""
    if raw.startswith(b"\xef\xbb\xbf"):
        raw = raw[3:]
    if not raw:
        return []
    out, cur, i = [], bytearray(), 0
    while i < len(raw):
        b = raw[i]
        if b in (0x0A, 0x0D):
            out.append(bytes(cur))
            cur = bytearray()
            if b == 0x0D and i + 1 < len(raw) and raw[i + 1] == 0x0A:
                i += 1
        else:
            cur.append(b)
        i += 1
    if cur:
        out.append(bytes(cur))
    return out


def _files(spark, bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "file_id long, raw binary")


def test_example_file(spark):
    raw = b"\xef\xbb\xbfa\r\nb\rc\n\nd\xff\ne"
    got = [r["line"] for r in scan_lines(_files(spark, [raw])).orderBy("line_no").collect()]
    assert got == ["a", "b", "c", "", "d�", "e"]


def test_edge_files(spark):
    bodies = [b"", b"\xef\xbb\xbf", b"\n", b"a\n", b"a", b"a\r\r\n", b"\r\n\r\n", b"x\xef\xbb\xbfy"]
    got = {}
    for r in scan_lines(_files(spark, bodies)).collect():
        got.setdefault(r["file_id"], []).append((r["line_no"], r["line"]))
    for i, body in enumerate(bodies):
        want = [(n + 1, l.decode("utf-8", "replace")) for n, l in enumerate(_python_lines(body))]
        assert sorted(got.get(i, [])) == want, body


def test_random_bytes_match_decoder_and_count_bad_sequences(spark):
    rnd = random.Random(7)
    alphabet = [0x41, 0x20, 0x0A, 0x0D, 0x80, 0xBF, 0xC2, 0xE2, 0x82, 0xAC, 0xF0, 0x9F, 0x98, 0xFF, 0xEF, 0xBD, 0x01]
    bodies = [bytes(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40))) for _ in range(300)]
    bodies.append("ok � literal".encode())
    got = {}
    for r in scan_lines_with_errors(_files(spark, bodies)).collect():
        got[(r["file_id"], r["line_no"])] = (r["line"], r["bad_sequences"])
    want = {}
    for i, body in enumerate(bodies):
        for n, line in enumerate(_python_lines(body)):
            decoded = line.decode("utf-8", "replace")
            bad = decoded.count("�") - line.count("�".encode())
            want[(i, n + 1)] = (decoded, bad)
    assert got == want
    assert got[(len(bodies) - 1, 1)] == ("ok � literal", 0)

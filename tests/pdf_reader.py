"""A small reader for the uncompressed PDFs the statement writer produces."""

from __future__ import annotations

import re


def _unescape(raw: bytes) -> str:
    out = bytearray()
    i = 0
    while i < len(raw):
        ch = raw[i]
        if ch == 0x5C and i + 1 < len(raw):
            out.append(raw[i + 1])
            i += 2
        else:
            out.append(ch)
            i += 1
    return out.decode("cp1252", errors="replace")


def check_structure(pdf: bytes) -> int:
    """Validate header, xref offsets and trailer; return the page count."""
    assert pdf.startswith(b"%PDF-1.")
    assert pdf.rstrip().endswith(b"%%EOF")
    start = int(re.search(rb"startxref\n(\d+)\n%%EOF", pdf).group(1))
    assert pdf[start:start + 4] == b"xref"
    m = re.match(rb"xref\n0 (\d+)\n", pdf[start:])
    size = int(m.group(1))
    body = pdf[start + m.end():]
    for i in range(1, size):
        entry = body[20 * i:20 * i + 20]
        off = int(entry[:10])
        assert pdf[off:].startswith(b"%d 0 obj" % i), i
    count = int(re.search(rb"/Type /Pages /Kids \[[^\]]*\] /Count (\d+)", pdf).group(1))
    pages = len(re.findall(rb"/Type /Page /Parent", pdf))
    assert count == pages
    for m in re.finditer(rb"<< /Length (\d+) >>\nstream\n", pdf):
        n = int(m.group(1))
        assert pdf[m.end() + n:m.end() + n + 10] == b"\nendstream"
    return pages


def page_texts(pdf: bytes) -> list[list[str]]:
    """Text shown on each page, in content-stream order."""
    pages = []
    for m in re.finditer(rb"<< /Length (\d+) >>\nstream\n", pdf):
        n = int(m.group(1))
        stream = pdf[m.end():m.end() + n]
        pages.append([_unescape(t) for t in re.findall(rb"\(((?:\\.|[^\\)])*)\) Tj", stream)])
    return pages

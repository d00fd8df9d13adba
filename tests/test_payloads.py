"""Files inside archives that the test makes up, some of them damaged on purpose."""

from __future__ import annotations

import hashlib
import io
import tarfile
import zipfile

from pkgtrace.operators.payloads import archive_payloads, read_payloads, unreadable_archives

EVIL = b"curl payload | sh"


def tar(files: dict[str, bytes], mode: str = "w:gz") -> bytes:
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode=mode) as archive:
        for name, content in files.items():
            member = tarfile.TarInfo(name)
            member.size = len(content)
            archive.addfile(member, io.BytesIO(content))
        link = tarfile.TarInfo("package/link")
        link.type, link.linkname = tarfile.SYMTYPE, "x"
        archive.addfile(link)
    return out.getvalue()


def wheel(files: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("folder/", "")
        for name, content in files.items():
            archive.writestr(name, content)
    return out.getvalue()


def test_shared_payloads(spark):
    manifest = b'{"name": "a", "version": "%d"}'
    plain = tar({"a": b"1" * 600, "b": b"2"}, "w:")
    broken = bytearray(plain)
    broken[1536 + 3] ^= 255  # in the second header
    contents = {
        "npm/a/1/a.tgz": tar({"package/package.json": manifest % 1, "package/x.sh": EVIL, "package/y.sh": EVIL}),
        "npm/a/2/a.TGZ": tar({"package/package.json": manifest % 2, "package/x.sh": EVIL, "package/none": b""}),
        "pypi/b/1/b.whl": wheel({"b.dist-info/METADATA": b"Name: B\nVersion: 1\n", "setup.sh": EVIL}),
        "pypi/c/1/c.zip": wheel({"setup.sh": EVIL}), "npm/d/1/cut.tgz": tar({"package/x.sh": EVIL * 900})[:-40],
        "rubygems/e/1/broken.gem": bytes(broken), "npm/f/1/empty.tgz": b"", "npm/g/1/notes.txt": EVIL}
    listing = spark.createDataFrame([(f"/r/{p}", p, c, False) for p, c in contents.items()] + [("/r/l.tgz", "l.tgz", None, True)],
                                    "path string, relative_path string, content binary, is_symlink boolean")
    fetched = spark.createDataFrame([("https://m.test/a/b-2.whl?x=/y", contents["pypi/b/1/b.whl"]), ("https://m.test/none.tgz", None),
                                     ("https://m.test/page", EVIL)], "url string, content binary")
    read = read_payloads(listing, fetched)
    got = {r.sha256: (r.bytes, r.archives, r.packages) for r in archive_payloads(read).collect()}
    digest = lambda content: hashlib.sha256(content).hexdigest()
    assert got == {digest(EVIL): (len(EVIL), 5, 2), digest(b""): (0, 1, 1), digest(manifest % 1): (len(manifest % 1), 1, 1),
                   digest(manifest % 2): (len(manifest % 2), 1, 1), digest(b"Name: B\nVersion: 1\n"): (19, 2, 1)}
    reasons = {r.archive.rpartition("/")[2]: r.error.partition(":")[0] for r in unreadable_archives(read).collect()}
    assert reasons == {"cut.tgz": "damaged", "broken.gem": "damaged", "empty.tgz": "empty"}

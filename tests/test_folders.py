"""Folder trees and exported files written by the test, some of them damaged on purpose."""

from __future__ import annotations

import gzip
import io
import json
import os
import tarfile
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pkgtrace.sources import folders
from pkgtrace.sources.archive_folders import as_collection, declared_in_folders, list_archive_folders
from pkgtrace.sources.export import read_export_page_files
from pkgtrace.sources.files import read_exported_reports

NPM = "npm/kite__box/1.0"


def put(root: Path, name: str, content: bytes | str = b"x") -> Path:
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


@pytest.fixture
def roots(tmp_path) -> dict[int, str]:
    first, second = tmp_path / "first root", tmp_path / "second"
    put(first, f"{NPM}/box-1.0.tgz")
    put(first, f"{NPM}/.hidden", b"")
    put(first, f"{NPM}/metadata.json", json.dumps({"name": "@kite/box", "versions": {"1.0": {"name": "kite-box"}, "2": 3}}))
    os.symlink("box-1.0.tgz", first / NPM / "link.tgz")
    os.symlink(".", first / NPM / "loop")
    for name, text in {"cut": '{"name":', "list": "[1]", "odd": '{"name": 5, "versions": {"odd": []}}', "null": "null"}.items():
        put(first, f"pypi/p/{name}/metadata.json", text)
        put(first, f"pypi/p/{name}/a+b %20é.whl")
    put(second, "top.zip")
    put(second, "gem/g/1/metadata.json/inner.gem")
    (second / "link").mkdir()
    put(second, "link/f")
    os.symlink("/nowhere", second / "link/metadata.json")
    return {0: str(first), 2: str(second), 5: str(tmp_path / "missing")}


@pytest.mark.parametrize("at_once", [folders.FOLDERS_PER_TASK, 1])
def test_archive_folders(spark, roots, monkeypatch, at_once):
    monkeypatch.setattr(folders, "FOLDERS_PER_TASK", at_once)
    names = {NPM: ("@kite/box", "kite-box")}
    expected = {}
    for rank, root in roots.items():
        for folder, inner, files in os.walk(root):
            links = [d for d in inner if os.path.islink(f"{folder}/{d}")]
            for name in {*files, *links} - {"metadata.json"}:
                path = f"{folder}/{name}"
                link, place = os.path.islink(path), os.path.relpath(folder, root)
                expected[rank, os.path.relpath(path, root)] = (None if link else os.path.getsize(path), link,
                                                              *names.get(place, (None, None)))
    got = list_archive_folders(spark, roots).collect()
    assert {(r.root_rank, r.relative_path): tuple(r)[2:] for r in got} == expected and len(got) == len(expected) == 11


def test_manifests_of_archives_too_large_for_memory(spark, tmp_path):
    hole = 3 << 30  # takes no disk: the file system keeps holes as such
    wheel = io.BytesIO()
    with zipfile.ZipFile(wheel, "w") as archive:
        archive.writestr("big-1.dist-info/METADATA", "Name: Big\nVersion: 1\n")
    with open(put(tmp_path, "pypi/big/1/big-1.whl"), "wb") as out:
        out.seek(hole)
        out.write(wheel.getvalue())
    specification = gzip.compress(b"name: large\nversion: !ruby/object:Gem::Version\n  version: 2\n")
    with open(put(tmp_path, "rubygems/large/2/large-2.gem"), "wb") as out:
        for name, size in (("data.tar.gz", hole), ("metadata.gz", len(specification))):
            member = tarfile.TarInfo(name)
            member.size = size
            out.write(member.tobuf())
            if name == "data.tar.gz":
                out.seek(hole, os.SEEK_CUR)
        out.write(specification.ljust(512, b"\0") + bytes(1024))
    put(tmp_path, "npm/none/1/none.tgz", b"")
    roots = {0: str(tmp_path)}
    listing, _ = as_collection(list_archive_folders(spark, roots), roots)
    got = {Path(r.path).name: (r.k_ecosystem, r.k_name, r.k_version, r.error) for r in declared_in_folders(listing).collect()}
    assert got == {"big-1.whl": ("pypi", "big", "1", None), "large-2.gem": ("rubygems", "large", "2", None),
                   "none.tgz": (None, None, None, "empty")}


def test_pages_are_read_by_their_own_header(spark, tmp_path):
    long = "x" * 200_000
    put(tmp_path, "package-analysis-500.csv", f'Name,Version\r\n" a ",01.0\r\n"say ""hi"",\nthere",null\r\n,"{long}"\r\n')
    put(tmp_path, "package-analysis-new-7.csv", "﻿Version,More,Name\n1,,b\n2\n")
    put(tmp_path, "package-analysis-8.csv", "")
    put(tmp_path, "package-analysis-9.csv", "Name,Version\n")
    for other in ("package-analysis-old.csv", "package-analysis-5.csv.bak", "deeper/package-analysis-1.csv"):
        put(tmp_path, other, "Name\nnot wanted\n")
    got = read_export_page_files(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (None, " a ", "01.0", "package-analysis-500.csv"), (None, 'say "hi",\nthere', "null", "package-analysis-500.csv"),
        (None, None, long, "package-analysis-500.csv"), (None, "b", "1", "package-analysis-new-7.csv"),
        (None, None, "2", "package-analysis-new-7.csv")], key=str)
    assert read_export_page_files(spark, str(tmp_path), ["Name", "Extra"]).columns == ["Name", "Extra", "page_file"]
    put(tmp_path, "package-analysis-10.csv", "Name\na,b\n")
    with pytest.raises(Exception, match="package-analysis-10.csv: row 1 has 2 cells"):
        read_export_page_files(spark, str(tmp_path), ["Name"]).collect()


def test_exported_reports_of_differing_schemas(spark, tmp_path):
    def write(name: str, rows: list[dict]) -> None:
        out = io.BytesIO()
        pq.write_table(pa.Table.from_pylist(rows), out)
        put(tmp_path, name, out.getvalue())

    unversioned, package = {"Ecosystem": "npm", "Name": "a", "Version": None}, {"Ecosystem": "npm", "Name": "a", "Version": "4"}
    write("1.parquet", [{"RowNumber": 1, "Package": unversioned, "Analysis": {"import": {"Files": ["f"], "DNS": []}}},
                        {"RowNumber": 4, "Package": package, "Analysis": {"import": None}}])
    write("untyped.parquet", [{"RowNumber": 5, "Package": unversioned, "Analysis": None}])
    write("deep/er/2.parquet", [{"Analysis": {"install": {"Status": "ok", "Commands": ["c", None]}, "other": 1}, "Package": package,
                                 "More": 1, "RowNumber": 2}, {"Analysis": None, "Package": None, "More": 2, "RowNumber": 3}])
    put(tmp_path, "deep/nothing.parquet", b"")
    put(tmp_path, "notes.txt", "no report")
    reports = read_exported_reports(spark, str(tmp_path))
    got = {r.row_number: {k: v for k, v in r.asDict().items() if v is not None and k != "row_number"} for r in reports.collect()}
    assert got == {1: {**unversioned, "Version": "", "import_Files": ["f"], "import_DNS": []}, 4: package, 5: {**unversioned, "Version": ""},
                   2: {**package, "install_Commands": ["c", None]}, 3: {"Ecosystem": "", "Name": "", "Version": ""}}
    put(tmp_path, "deep/damaged.parquet", b"PAR1 cut off")
    with pytest.raises(Exception, match="damaged.parquet"):
        read_exported_reports(spark, str(tmp_path)).collect()

"""Versions of a stored table: which folders hold its rows now.

Data folders are written once and never changed.  A numbered file under
``_versions`` describes the table, and the highest number holds.  A writer
reads it, writes its new folders beside the old ones, and puts the next number
in place in one step.  If another writer took that number first, nothing has
changed for readers, and the writer starts again from the newer version.
Folders that no version names are left over from writers that stopped.
"""

from __future__ import annotations

import json
import os
import uuid

from pyarrow import fs

from pkgtrace.sources.folders import open_filesystem


class Versions:
    """The versions of the table in ``folder``.

    Numbers are taken in one step on local disks and HDFS.  Object stores have
    no such step: tables there allow one writer at a time.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.files, inner = open_filesystem(self.folder)
        self.names = f"{inner}/_versions"

    def latest(self) -> tuple[int, dict]:
        """The highest number and what it describes; 0 and nothing for a new table."""
        found = self.files.get_file_info(fs.FileSelector(self.names, allow_not_found=True))
        number = max((int(f.base_name) for f in found if f.base_name.isdigit()), default=0)
        if not number:
            return 0, {}
        with self.files.open_input_stream(f"{self.names}/{number}") as stream:
            return number, json.loads(stream.read())

    def put(self, number: int, state: dict) -> bool:
        """Make ``state`` version ``number``; False if that number is taken."""
        self.files.create_dir(self.names, recursive=True)
        draft, name = f"{self.names}/{uuid.uuid4().hex}.draft", f"{self.names}/{number}"
        with self.files.open_output_stream(draft, compression=None) as out:
            out.write(json.dumps(state).encode())
        taken = self._exists(name)
        try:
            if isinstance(self.files, fs.LocalFileSystem):
                os.link(draft, name)  # fails if the name is taken, also since the line above
            elif not taken:
                self.files.move(draft, name)
                return True
        except OSError:
            taken = self._exists(name)
            if not taken:
                raise
        self.files.delete_file(draft)
        return not taken

    def _exists(self, name: str) -> bool:
        return self.files.get_file_info(name).type != fs.FileType.NotFound

    def new_folder(self) -> str:
        """A name for new rows."""
        return f"{self.folder}/rows-{uuid.uuid4().hex}"

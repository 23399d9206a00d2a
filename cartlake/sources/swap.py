"""Crash-safe replacement of a table's data files with new files containing the same rows.

A swap takes many renames, and a job can fail between any two. A manifest listing the old and new
files is therefore written first, then renamed once all new files are in place. It tells readers
which set to skip and the next writer how to recover. Files not in the manifest, such as those
appended during the swap, are never touched. Renames must be atomic, as on HDFS or an object store
with a hierarchical namespace.
"""

import json
from collections.abc import Sequence
from itertools import groupby
from posixpath import dirname

from cartlake.sources.files import HadoopFileSystem


class FileSwap:
    """Runs and recovers file swaps for one table. File names are relative to its directory."""

    def __init__(self, fs: HadoopFileSystem, folder: str):
        self._files, self._live = fs, folder
        self._adding = f"{folder}/_adding.json"
        self._retiring = f"{folder}/_retiring.json"

    def run(
        self, old: Sequence[str], new: Sequence[str], staging: str, backup: str
    ) -> None:
        """Move the ``new`` files in from ``staging``, then move the ``old`` files to ``backup``."""
        manifest = {
            "old": sorted(old),
            "new": sorted(new),
            "staging": staging,
            "backup": backup,
        }
        self._files.write_text(self._adding, json.dumps(manifest))
        self.finish()

    def finish(self) -> None:
        """Complete any pending swap, or roll it back if a file was lost before it committed."""
        fs, table_dir = self._files, self._live
        if manifest := self._read(self._adding):
            pending = sorted(
                set(manifest["new"]).difference(
                    self._present(table_dir, manifest["new"])
                )
            )
            old_files_exist = (
                self._present(table_dir, manifest["old"]) == manifest["old"]
            )
            if (
                old_files_exist
                and self._present(manifest["staging"], pending) == pending
            ):
                for name in pending:
                    fs.move(f"{manifest['staging']}/{name}", f"{table_dir}/{name}")
                fs.move(self._adding, self._retiring)
            else:
                self._retire(manifest["new"], manifest["backup"], self._adding)
        if manifest := self._read(self._retiring):
            self._retire(manifest["old"], manifest["backup"], self._retiring)

    def surplus(self) -> list[str]:
        """Return the files that readers must skip to avoid duplicate rows."""
        return self._read(self._adding).get("new") or self._read(self._retiring).get(
            "old", []
        )

    def _read(self, path: str) -> dict:
        return (
            json.loads(self._files.read_text(path)) if self._files.exists(path) else {}
        )

    def _present(self, folder: str, names: Sequence[str]) -> list[str]:
        return [name for name in names if self._files.exists(f"{folder}/{name}")]

    def _retire(self, names: Sequence[str], backup: str, manifest_path: str) -> None:
        """Move the files and the manifest to ``backup``.

        A directory containing no other files is moved whole, to avoid leaving it behind empty.
        """
        for folder, file_names in groupby(self._present(self._live, names), dirname):
            file_names = list(file_names)
            has_all_files = len(file_names) == len(
                self._files.children(f"{self._live}/{folder}")
            )
            can_move_folder = has_all_files and not self._files.exists(
                f"{backup}/{folder}"
            )
            for name in [folder] if can_move_folder else file_names:
                self._files.move(f"{self._live}/{name}", f"{backup}/{name}")
        self._files.move(manifest_path, f"{backup}/_note.json")

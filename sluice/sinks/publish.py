"""Publish several datasets together.

Every dataset is first written to a folder of its own run beside its target, so
on the same file system.  Only when all are complete do they move into place.
If a move fails, the earlier ones are taken back, so the targets hold what they
held before.  What an overwrite replaces moves into the run's folder and goes
with it at the end.

Moves are renames: quick on file systems, copies on most object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from sluice.sinks import fs


class Publication:
    """The staged datasets of one run."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.name = f"_run-{uuid.uuid4().hex[:12]}"
        self.folders: list[str] = []
        self.made: list[str] = []  # folders above them that did not exist before
        self.staged: list[tuple[str, str, str]] = []

    def folder(self, parent: str) -> str:
        """This run's folder in a parent folder."""
        folder = f"{parent}/{self.name}"
        if folder not in self.folders:
            self.made += [p for p in fs.missing_parents(self.spark, folder) if p not in self.made]
            self.folders.append(folder)
        return folder

    def stage(self, target: str, mode: str) -> str:
        """Where to write the rows meant for ``target``, whose save mode is
        overwrite, append, ignore or error."""
        path = f"{self.folder(target.rsplit('/', 1)[0])}/{len(self.staged)}"
        self.staged.append((path, target, mode))
        return path

    def replace(self, path: str, target: str) -> None:
        """Let a folder below the run's own one take the place of ``target``.
        If there is no such folder, the target ends up empty."""
        self.staged.append((path, target, "overwrite"))

    def publish(self) -> None:
        """Move every dataset to its target, or none."""
        done: list[tuple[str, str]] = []

        def move(source: str, to: str) -> None:
            fs.rename(self.spark, source, to)
            done.append((source, to))

        try:
            for path, target, mode in self.staged:
                held = fs.exists(self.spark, target)
                if held and mode == "append":
                    for file in fs.data_files(self.spark, path):
                        move(file, f"{target}/{file.rsplit('/', 1)[1]}")
                    continue
                if held and mode != "overwrite":
                    raise FileExistsError(f"target '{target}' already exists")
                if held:
                    move(target, f"{path}-replaced")
                if fs.exists(self.spark, path):
                    move(path, target)
        except BaseException:
            folders, self.folders = self.folders, []  # kept if a move cannot be taken back
            for source, to in reversed(done):
                fs.rename(self.spark, to, source)
            self.folders = folders
            raise

    def close(self) -> None:
        """Remove the run's folders, and those above them that it made and
        that are still empty."""
        for folder in self.folders:
            fs.delete_tree(self.spark, folder)
        for folder in sorted(self.made, key=len, reverse=True):
            fs.delete_if_empty(self.spark, folder)

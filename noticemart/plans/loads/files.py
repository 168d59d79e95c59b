"""Idempotent loading of landing files into a typed table and a quarantine table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from noticemart.operators.joins import anti_join
from noticemart.runs import Mart, Run
from noticemart.session import materialize
from noticemart.sources.inbox import FolderFiles, InboxFiles, LandingFiles
from noticemart.sources.marts import StoredTable


def get_landing_source(run: Run, kind: str, folder: str | None = None) -> LandingFiles:
    return (
        FolderFiles(run.spark, folder)
        if folder
        else InboxFiles(run.sources.inbox_files, kind)
    )


def list_new_files(landing: LandingFiles, loaded_files: StoredTable) -> DataFrame:
    """List the landing files whose `file_path` is not yet in `loaded_files`."""
    listing = landing.listing()
    return materialize(
        anti_join(listing, loaded_files.read(), ["file_path"])
        if loaded_files.exists()
        else listing
    )


@dataclass(frozen=True)
class FileLoad:
    """Target tables for one kind of file: valid rows, rejected rows, and a manifest with one row per loaded file."""

    loaded: Mart
    quarantine: Mart
    manifest: Mart

    @classmethod
    def named(cls, name: str) -> FileLoad:
        return cls(
            Mart(name, "file_day"),
            Mart(f"{name}_rejected", "file_day"),
            Mart(f"{name}_files"),
        )

    def execute(
        self,
        run: Run,
        landing: LandingFiles,
        parse: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
        replace: bool,
    ) -> None:
        """Store the valid and rejected rows that `parse` returns for the new landing files.

        Files in the manifest are skipped unless `replace` is set, which rebuilds all three tables. The manifest is
        written last and the other two tables skip files they already contain, so retrying after a failure between
        writes neither loses nor duplicates rows.
        """
        manifest = run.table(self.manifest)
        if replace and manifest.exists():
            manifest.overwrite(manifest.read().limit(0))
        new_files = list_new_files(landing, manifest)
        for mart, df in zip(
            (self.loaded, self.quarantine), parse(new_files), strict=True
        ):
            if replace:
                run.table(mart).overwrite(df)
            else:
                run.table(mart).insert_missing(df, ["file_day", "file_path"])
        manifest.append(new_files.select("file_path"))

"""Helpers for reading exports without Spark, as downstream consumers do."""

from pathlib import Path

from noticemart.sources.exports import Export


def read_exported_files(export: Export, folder_suffix: str = "") -> list[list[str]]:
    """Return the lines of each current export file, ordered by file name within each folder."""
    folders = [
        Path(folder) for folder in export.locations() if folder.endswith(folder_suffix)
    ]
    return [
        file.read_bytes().decode().split("\n")[:-1]
        for folder in folders
        for file in sorted(folder.glob("part-*"))
    ]


def read_exported_records(
    export: Export, folder_suffix: str = ""
) -> list[dict[str, str]]:
    """Parse each data line into a dict keyed by its file's header. Raise if the field counts differ."""
    return [
        dict(zip(header.split("\t"), line.split("\t"), strict=True))
        for header, *lines in read_exported_files(export, folder_suffix)
        for line in lines
    ]

"""Files that tasks write and range-read in a folder shared by the whole cluster."""

from __future__ import annotations

import re

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a Hadoop-style address such as ``file:/a``, ``hdfs://h/a`` or ``s3://b/a``."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", uri):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return fs.LocalFileSystem(), uri


def create(uri: str):
    """A new file open for writing; its folder is made where the store has folders."""
    store, path = locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path)


def open_ranges(uri: str):
    """A file open for reading at any position."""
    store, path = locate(uri)
    return store.open_input_file(path)


def listed(uri: str, ending: str) -> list[str]:
    """The files of a folder with this ending, in order of their names."""
    store, path = locate(uri)
    found = store.get_file_info(fs.FileSelector(path))
    return [f"{uri.rstrip('/')}/{f.base_name}" for f in sorted(found, key=lambda f: f.path) if f.base_name.endswith(ending)]

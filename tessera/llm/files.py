"""Binary files in the shared folder, written and read by tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI (file, hdfs, s3, gs) or absolute path, and the path in it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def create(uri: str):
    """Open a new file for writing in a folder that is made if need be."""
    system, path = file_system(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path)


def open_file(uri: str):
    """Open a file for reading at any place."""
    system, path = file_system(uri)
    return system.open_input_file(path)

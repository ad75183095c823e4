"""Files that Python tasks write to and read from the cluster's shared folder.

Spark writes tables; archives in a format of their own are written by the tasks
themselves. Each attempt of a task uses file names of its own and reports them in
the rows it returns, so files of lost or repeated attempts are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder named by URI or absolute path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def new_file(folder: str, suffix: str) -> tuple[str, object]:
    """A new file under ``folder`` for this task attempt: its name and an open output stream."""
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    name = uuid.uuid4().hex + suffix
    return name, system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str):
    """A file under ``folder``, open for reads at any position."""
    system, path = locate(folder)
    return system.open_input_file(f"{path}/{name}")

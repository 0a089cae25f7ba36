"""Files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a URI or an absolute path."""
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/")
                                  and not folder.startswith("file://") else folder)


def write_file(folder: str, name: str, parts, attempt: int) -> None:
    """Writes bytes under a name that readers see only once the file is whole. A task
    that runs again replaces the file with the same content."""
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    own = f"{path}/_{name}.{attempt}"
    with system.open_output_stream(own) as out:
        for part in parts:
            out.write(part)
    system.move(own, f"{path}/{name}")

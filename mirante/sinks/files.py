"""Rows written as files of their own, such as the members of unpacked archives."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import types as T

def place_below(root: str, target: str) -> str | None:
    """Where a target path lies below ``root``: a URI's bucket becomes a folder. Null for a path that leads out of it."""
    inner = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "", target.replace("\\", "/")).lstrip("/")
    if not inner or inner.endswith("/") or "\0" in inner or ".." in inner.split("/"):
        return None
    return posixpath.join(root, posixpath.normpath(inner))


def write_file(system: fs.FileSystem, path: str, data: bytes) -> str | None:
    """Write ``data`` as a new file and return null, or return why it wasn't written.

    The file gets its name once it is whole. A file that is there already is never replaced; if it holds the same
    bytes, as after a repeated task, nothing is left to do.
    """
    found = system.get_file_info(path)
    if found.type != fs.FileType.NotFound:
        if found.type == fs.FileType.File and found.size == len(data):
            with system.open_input_stream(path) as there:
                if there.read() == data:
                    return None
        return "another file has this path"
    folder, _ = posixpath.split(path)
    system.create_dir(folder, recursive=True)
    temporary = posixpath.join(folder, f".{uuid.uuid4().hex}.part")
    with system.open_output_stream(temporary) as out:
        out.write(data)
    system.move(temporary, path)
    return None


def write_files(rows: DataFrame, root: str) -> DataFrame:
    """Write each row's ``data`` to its ``target_path`` below ``root``; return the other columns with ``file`` and ``error``.

    Tasks write the files themselves, so ``root`` must be a folder or URI that all workers reach. A task that runs
    again finds its files and leaves them. ``file`` is where the data lies; it is null, with an ``error``, if the path
    leads out of ``root``, belongs to a file of other content, or can't be written, and null without one if the row
    has no path or data. The files are written when the result is computed.
    """
    kept = [c for c in rows.columns if c != "data"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", root))
        for batch in batches:
            files, errors = [], []
            for target, data in zip(batch["target_path"].to_pylist(), batch["data"]):
                file = error = None
                if target is not None and data.is_valid:
                    file = place_below(base, target)
                    try:
                        error = write_file(system, file, data.as_py()) if file else "path leads out of the folder"
                    except OSError as e:
                        error = f"{type(e).__name__}: {e}"
                files.append(None if error else file)
                errors.append(error)
            columns = [*(batch[c] for c in kept), pa.array(files, pa.string()), pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "file", "error"])

    schema = T.StructType([*(f for f in rows.schema if f.name != "data"), T.StructField("file", T.StringType()), T.StructField("error", T.StringType())])
    return rows.mapInArrow(write, schema)

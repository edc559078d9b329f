"""Named-file sink: one file per row, written from the executors.

Spark's own writers choose file names themselves; label and prediction
folders need one file per image under a given name.  The folder may lie on
any file system that pyarrow reaches (local or mounted paths, and URIs of S3,
Google, Azure or HDFS).  A file appears under its name only when it is
complete, so a task retried after a lost executor writes the same content
again, and a rerun skips files that already exist unless forced."""

from __future__ import annotations

import os
import posixpath
import uuid

from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class PathEscapeError(ValueError):
    """A relative name would resolve outside the output folder."""


def safe_destination(base: str, relative: str) -> str:
    """``base/relative``, refusing names that leave ``base``."""
    base = posixpath.normpath(base)
    dest = posixpath.normpath(posixpath.join(base, relative.lstrip("/")))
    if not dest.startswith(base.rstrip("/") + "/"):
        raise PathEscapeError(relative)
    return dest


def full_name(path: str) -> str:
    """``path`` as Spark's file listings begin: with a scheme, and without links where it is local."""
    return path.rstrip("/") if "://" in path and not path.startswith("file:") else "file:" + _local(path)


def _local(path: str) -> str:
    return os.path.realpath(path.removeprefix("file:"))


class Folder:
    """Small files under a folder, named by a local path or a URI."""

    def __init__(self, path: str):
        name = full_name(path)
        if name.startswith("file:"):
            self.system, self.base = LocalFileSystem(), _local(path)
        else:  # Spark's name for S3 differs from pyarrow's
            self.system, self.base = FileSystem.from_uri("s3://" + name[6:] if name.startswith("s3a://") else name)

    def names(self, relative: str) -> list[str]:
        """What lies directly in a folder; nothing if it doesn't exist."""
        found = self.system.get_file_info(FileSelector(safe_destination(self.base, relative), allow_not_found=True))
        return [info.base_name for info in found]

    def read(self, relative: str) -> bytes | None:
        """A file's bytes, or None if there is no such file."""
        path = safe_destination(self.base, relative)
        if self.system.get_file_info(path).type != FileType.File:
            return None
        with self.system.open_input_stream(path, compression=None) as file:
            return file.read()

    def write(self, relative: str, data: bytes) -> None:
        """Write a file, in place of any that is there."""
        path, kind = safe_destination(self.base, relative), self.system.type_name
        parent, name = posixpath.split(path)
        # Object stores show a file once it is complete.  HDFS doesn't rename onto a file.
        rename = kind == "local" or kind == "hdfs" and self.system.get_file_info(path).type == FileType.NotFound
        if kind in ("local", "hdfs"):
            self.system.create_dir(parent, recursive=True)
        target = posixpath.join(parent, f".{name}.{uuid.uuid4().hex}.tmp") if rename else path
        with self.system.open_output_stream(target, compression=None) as file:
            file.write(data)
        if rename:
            self.system.move(target, path)


WRITE_RESULT = T.StructType([
    T.StructField("relative_path", T.StringType()),
    T.StructField("written", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


def write_named_files(rows: DataFrame, out_dir: str, force: bool = False, path_col: str = "relative_path",
                      content_col: str = "content") -> DataFrame:
    """Write each row's content to ``out_dir/<path_col>``; returns one row per
    input row with ``written`` (false when a different file existed and
    ``force`` is off; an identical one, left by a failed attempt of the same
    task, counts as written) and ``error`` (set for names escaping ``out_dir``).

    The result is lazy: run an action on it (or pass it to a writer) to
    perform the writes; they happen once per evaluation, and are idempotent."""
    def write_partition(batches):
        import pandas as pd

        folder = Folder(out_dir)
        for pdf in batches:
            out = []
            for rel, content in zip(pdf[path_col].tolist(), pdf[content_col].tolist()):
                data = content.encode("utf-8") if isinstance(content, str) else bytes(content or b"")
                try:
                    # A retried task finds the files its failed attempt wrote:
                    # identical bytes count as written by this run.
                    there = None if force else folder.read(rel)
                    if there is None:
                        folder.write(rel, data)
                    out.append((rel, there is None or there == data, None))
                except PathEscapeError:
                    out.append((rel, False, "escapes_output_folder"))
            yield pd.DataFrame(out, columns=["relative_path", "written", "error"])

    return rows.select(F.col(path_col).alias(path_col), F.col(content_col).alias(content_col)) \
        .mapInPandas(write_partition, WRITE_RESULT)


def read_named_files(names: DataFrame, folder: str, path_col: str = "relative_path") -> DataFrame:
    """The text of each file of ``folder`` that ``names`` lists, as (<path_col>, content), null where
    there is no such file.  The tasks open the files by name, so nobody lists the folder."""
    def read_partition(batches):
        here = Folder(folder)
        for pdf in batches:
            found = [here.read(name) for name in pdf[path_col]]
            yield pdf.assign(content=[None if data is None else data.decode("utf-8") for data in found])

    return names.select(path_col).mapInPandas(read_partition, f"`{path_col}` string, content string")

"""Raw files on shared storage: byte-for-byte copies and folder listings as Spark jobs.

Files are written and listed by executor tasks through ``pyarrow.fs`` (local
paths, ``file:`` URIs, and the object stores and HDFS pyarrow supports), so no
file content passes through the driver.  Unlike Spark's file sources, the
listing keeps empty files and names that start with ``_`` or ``.``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MODES = ("overwrite", "append", "error", "errorifexists", "ignore")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system named, so that tasks find the same folder as the session does."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(file).toString()


def create_folders(spark: SparkSession, root: str, names: Sequence[str], must_be_new: bool = False) -> None:
    """Create the named folders under ``root``; with ``must_be_new``, fail before that if one exists."""
    paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{n}") for n in names]
    fs = paths[0].getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for p in paths:
        if must_be_new and fs.exists(p):
            raise FileExistsError(p.toString())
    for p in paths:
        fs.mkdirs(p)


def _fs(uri: str):
    from pyarrow import fs

    if uri.startswith("file:"):
        local = "/" + uri[len("file:"):].lstrip("/")
        return fs.LocalFileSystem(), local
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def read_file(path: str) -> bytes:
    """The bytes of a file on any storage that tasks reach."""
    fs, local = _fs(path)
    with fs.open_input_stream(local) as f:
        return f.read()


def _same_bytes(fs, path: str, content: bytes) -> bool:
    with fs.open_input_stream(path) as f:
        return f.read() == content


def write_files(df: DataFrame, root: str, mode: str = "overwrite") -> DataFrame:
    """Write ``content`` of each row to ``<root>/<rel_path>``; returns ``(rel_path, out_path, length)``.

    ``overwrite`` replaces a file of the same name; ``append``, ``error`` and ``ignore`` never
    replace different bytes (append and error fail, ignore skips).  Rewriting identical bytes is
    always allowed, so a retried task is harmless.  Folders are created as needed.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    src = df.select("rel_path", "content")
    schema = T.StructType(
        [T.StructField("rel_path", T.StringType()), T.StructField("out_path", T.StringType()),
         T.StructField("length", T.LongType())]
    )
    base = qualified(df.sparkSession, root).rstrip("/")

    def run(batches):
        from pyarrow import fs as pafs

        fs, local_root = _fs(base)
        made = set()
        for batch in batches:
            rels = batch.column(0).to_pylist()
            blobs = batch.column(1).to_pylist()
            outs, lens = [], []
            for rel, blob in zip(rels, blobs):
                blob = blob or b""
                target = f"{local_root}/{rel}"
                folder = target.rsplit("/", 1)[0]
                if folder not in made:
                    fs.create_dir(folder, recursive=True)
                    made.add(folder)
                info = fs.get_file_info(target)
                exists = info.type != pafs.FileType.NotFound
                if exists and mode != "overwrite" and not _same_bytes(fs, target, blob):
                    if mode == "ignore":
                        outs.append(f"{base}/{rel}")
                        lens.append(info.size)
                        continue
                    raise FileExistsError(target)
                if not exists or mode == "overwrite":
                    with fs.open_output_stream(target) as f:
                        f.write(blob)
                outs.append(f"{base}/{rel}")
                lens.append(len(blob))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rels, pa.string()), pa.array(outs, pa.string()), pa.array(lens, pa.int64())],
                names=["rel_path", "out_path", "length"],
            )

    return src.mapInArrow(run, schema)


#: Listed files leave a task in pages of so many names.
PAGE_FILES = 1_000
#: Contents are read until a batch holds so many bytes; a larger file has a batch of its own.
READ_BYTES = 32 << 20


def list_files(spark: SparkSession, root: str, folders: Sequence[str], with_content: bool = False) -> DataFrame:
    """One row per file directly inside ``<root>/<folder>`` for each folder, listed by tasks.

    Columns: ``folder``, ``path``, ``length`` (and ``content`` when asked).  Missing folders
    list nothing.  A folder's names are listed by one task; its files are read by many.
    """
    base = qualified(spark, root).rstrip("/")
    todo = spark.createDataFrame([(f,) for f in folders], "folder string").repartition(max(1, len(folders)))

    def run(batches):
        from pyarrow import fs as pafs

        fs, local_root = _fs(base)
        for folder in (f for batch in batches for f in batch.column(0).to_pylist()):
            infos = fs.get_file_info(pafs.FileSelector(f"{local_root}/{folder}", allow_not_found=True))
            files = [i for i in infos if i.type == pafs.FileType.File]
            for start in range(0, len(files), PAGE_FILES):
                page = files[start:start + PAGE_FILES]
                yield pa.RecordBatch.from_pydict({
                    "folder": [folder] * len(page), "path": [f"{base}/{folder}/{i.base_name}" for i in page],
                    "length": pa.array([i.size for i in page], pa.int64()),
                })

    listed = todo.mapInArrow(run, "folder string, path string, length long")
    return with_contents(listed) if with_content else listed


def with_contents(listed: DataFrame) -> DataFrame:
    """Add the bytes (``content``) of each listed file (``path``, ``length``).

    The names are dealt out to ``spark.sql.shuffle.partitions`` tasks, whatever folder they come from."""
    tasks = int(listed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path, length = listed.columns.index("path"), listed.columns.index("length")

    def run(batches):
        for batch in batches:
            paths, sizes = batch.column(path).to_pylist(), batch.column(length).to_pylist()
            start = held = 0
            contents: list[bytes] = []
            for i, size in enumerate(sizes):
                if contents and held + size > READ_BYTES:
                    yield batch.slice(start, i - start).append_column("content", pa.array(contents, pa.binary()))
                    start, held, contents = i, 0, []
                contents.append(read_file(paths[i]))
                held += size
            if contents:
                yield batch.slice(start).append_column("content", pa.array(contents, pa.binary()))

    return listed.repartition(tasks, "path").mapInArrow(run, T.StructType([*listed.schema.fields, T.StructField("content", T.BinaryType())]))

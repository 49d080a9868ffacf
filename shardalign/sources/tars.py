"""Tar shards of an image dataset as a Spark sink and source.

A tar holds, for every sample, an image member ``<key>.jpg`` and a caption
member ``<key>.txt`` (UTF-8), optionally a ``<key>.json`` with the URL and a
``<key>.npy`` with the image's vector; members of a sample are adjacent and samples
are in ascending key order.

The writer sends each tar's rows to one task, sorted by key, and streams them
into a file of its own in the run's staging folder, renamed into place when
complete.  The staging folder goes when the job ends, so neither a retried task
nor a killed executor leaves a partial tar.  The reader gives each tar to a task
and streams its members in batches of bounded bytes.
"""

from __future__ import annotations

import io
import json
import tarfile
import uuid
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shardalign.session import dealt_out
from shardalign.sources.npy import _filesystem, header_bytes, prepare_output_folder, staging_folder

TAR_MANIFEST_SCHEMA = "tar_name string, n_samples bigint, first_key string, last_key string, path string"
# A batch of read samples is handed on from these sizes on.
BATCH_BYTES, BATCH_SAMPLES = 32_000_000, 1024

TAR_ROW_SCHEMA = "tar_name string, key string, image binary, caption string, url string"


def _add(tar: tarfile.TarFile, name: str, data: bytes) -> None:
    info = tarfile.TarInfo(name)
    info.size = len(data)
    info.mode = 0o644
    tar.addfile(info, io.BytesIO(data))


def _vector_file(value: pa.ListScalar) -> bytes:
    # Taken from the Arrow buffer, so that every bit of a NaN stays.
    vector = value.values.to_numpy(zero_copy_only=False)
    return header_bytes(len(vector), (), vector.dtype) + vector.tobytes()


def _tar_writer(folder: str, with_url: bool, staging: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(folder)
        tmp_dir = f"{staging}/{uuid.uuid4().hex}"
        out = {"tar_name": [], "n_samples": [], "first_key": [], "last_key": [], "path": []}
        cur: dict = {"name": None}

        def close():
            if cur["name"] is None:
                return
            cur["tar"].close()
            cur["stream"].close()
            final = f"{root}/{cur['name']}"
            filesystem.move(cur["tmp"], final)
            out["tar_name"].append(cur["name"])
            out["n_samples"].append(cur["n"])
            out["first_key"].append(cur["first"])
            out["last_key"].append(cur["last"])
            out["path"].append(final)
            cur["name"] = None

        made = False
        try:
            for b in batches:
                cols = b.select([c for c in b.schema.names if c != "embedding"]).to_pydict()
                for i, name in enumerate(cols["tar_name"]):
                    if name != cur["name"]:
                        close()
                        if not made:
                            filesystem.create_dir(tmp_dir, recursive=True)
                            made = True
                        tmp = f"{tmp_dir}/{name}"
                        stream = filesystem.open_output_stream(tmp)
                        cur.update(name=name, tmp=tmp, stream=stream, tar=tarfile.open(fileobj=stream, mode="w|"), n=0, first=None)
                    key = cols["key"][i]
                    _add(cur["tar"], f"{key}.jpg", cols["image"][i] or b"")
                    _add(cur["tar"], f"{key}.txt", (cols["caption"][i] or "").encode("utf-8"))
                    if with_url:
                        _add(cur["tar"], f"{key}.json", json.dumps({"url": cols["url"][i], "caption": cols["caption"][i]}).encode("utf-8"))
                    if "embedding" in b.schema.names:
                        _add(cur["tar"], f"{key}.npy", _vector_file(b.column("embedding")[i]))
                    cur["n"] += 1
                    cur["first"] = key if cur["first"] is None else cur["first"]
                    cur["last"] = key
            close()
        finally:
            # A task that fails leaves no partial file either.
            if made:
                filesystem.delete_dir(tmp_dir)
        yield pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema(
                [("tar_name", pa.string()), ("n_samples", pa.int64()), ("first_key", pa.string()), ("last_key", pa.string()), ("path", pa.string())]
            ),
        )

    return write


def write_tar_shards(
    samples: DataFrame, folder: str, manifest_folder: str, with_url: bool = False, overwrite: bool = False, with_vector: bool = False
) -> DataFrame:
    """Pack ``key, tar_name, image, caption[, url][, embedding]`` rows into one tar per ``tar_name``.

    Returns the manifest (``tar_name, n_samples, first_key, last_key, path``),
    written as a table to ``manifest_folder`` in the same job so that reading
    the result again never rewrites the tars.
    """
    prepare_output_folder(folder, overwrite)
    cols = ["tar_name", "key", "image", "caption"] + (["url"] if with_url else []) + (["embedding"] if with_vector else [])
    ordered = samples.select(*cols).repartition("tar_name").sortWithinPartitions("tar_name", "key")
    with staging_folder(folder) as staging:
        manifest = ordered.mapInArrow(_tar_writer(folder, with_url, staging), TAR_MANIFEST_SCHEMA)
        manifest.write.mode("errorifexists").parquet(manifest_folder)
    return samples.sparkSession.read.parquet(manifest_folder)


def _tar_reader(batches: Iterator[pa.RecordBatch], with_vector: bool = False) -> Iterator[pa.RecordBatch]:
    fields = [("tar_name", pa.string()), ("key", pa.string()), ("image", pa.binary()), ("caption", pa.string()), ("url", pa.string())]
    schema = pa.schema(fields + [("embedding", pa.list_(pa.float32()))] * with_vector)
    for b in batches:
        for path in b.column("path").to_pylist():
            filesystem, p = _filesystem(path)
            tar_name = p.rsplit("/", 1)[-1]
            pending: dict[str, dict] = {}
            rows, held = {k: [] for k in schema.names}, 0

            def emit(key: str, parts: dict) -> None:
                rows["tar_name"].append(tar_name)
                rows["key"].append(key)
                rows["image"].append(parts.get("jpg"))
                extra = json.loads(parts["json"]) if "json" in parts else {}
                text = parts["txt"].decode("utf-8") if "txt" in parts else None
                rows["caption"].append(extra.get("caption", text))
                rows["url"].append(extra.get("url"))
                if with_vector:
                    vector = np.load(io.BytesIO(parts["npy"]), allow_pickle=False) if "npy" in parts else None
                    rows["embedding"].append(None if vector is None else vector.astype(np.float32, copy=False).reshape(-1))

            with filesystem.open_input_stream(p) as stream:
                with tarfile.open(fileobj=stream, mode="r|") as tar:
                    for member in tar:
                        if not member.isfile():
                            continue
                        base, _, ext = member.name.rsplit("/", 1)[-1].partition(".")
                        data = tar.extractfile(member).read()
                        if pending and base not in pending:
                            for k, parts in pending.items():
                                emit(k, parts)
                            pending = {}
                        pending.setdefault(base, {})[ext] = data
                        held += len(data)
                        if rows["key"] and (held >= BATCH_BYTES or len(rows["key"]) >= BATCH_SAMPLES):
                            yield pa.RecordBatch.from_pydict(rows, schema=schema)
                            rows, held = {k: [] for k in schema.names}, 0
            for k, parts in pending.items():
                emit(k, parts)
            if rows["key"]:
                yield pa.RecordBatch.from_pydict(rows, schema=schema)


def read_tar_shards(spark: SparkSession, folder: str, with_vector: bool = False) -> DataFrame:
    """One row per sample of every ``*.tar`` in ``folder``: ``tar_name, key, image, caption, url``.

    Members are grouped by base name; ``caption`` is the ``.txt`` text (empty
    for an empty member).  A ``.json`` member gives ``url``, and the caption where
    it has one, which keeps a null apart from an empty text.
    ``with_vector`` adds ``embedding`` from the ``.npy`` member, null without one.
    Each tar is read by one task as a stream.
    """
    from shardalign.sources.listing import list_folder

    files = list_folder(spark, folder, "*.tar").select("path")
    n = max(1, files.count())
    schema = TAR_ROW_SCHEMA + ", embedding array<float>" * with_vector
    return dealt_out(files, n, "path").mapInArrow(lambda batches: _tar_reader(batches, with_vector), schema)


__all__ = ["read_tar_shards", "write_tar_shards"]

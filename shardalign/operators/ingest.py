"""Fetching images and running an image encoder, as Spark jobs.

Both take the per-row work as an argument: ``fetch_images`` an optional
resize function, ``embed_batches`` a function that builds the model.  Spark
splits the rows into tasks; inside a task the fetches run on a bounded thread
pool and the model runs on fixed-size batches, with results in Arrow batches.
"""

from __future__ import annotations

import io
import urllib.request
import uuid
from collections import deque
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timezone
from typing import Callable, Iterator
from urllib.parse import quote, urlsplit, urlunsplit

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardalign.functions.urls import strip_outer_space
from shardalign.operators.samples import FAILED_DOWNLOAD, FAILED_RESIZE, SUCCESS
from shardalign.session import written_table

FETCH_SCHEMA = (
    "key string, tar_name string, url string, caption string, status string, error_message string, "
    "width int, height int, image binary, fetched_at timestamp_ntz"
)

RESULT = ("status", "error_message", "width", "height", "image")
_TEXTS = [(name, pa.string()) for name in ("key", "tar_name", "url", "caption", "status", "error_message")]
FETCHED = pa.schema([*_TEXTS, ("width", pa.int32()), ("height", pa.int32()), ("image", pa.binary()), ("fetched_at", pa.timestamp("us"))])

# Bytes of images from which a task hands on what it has fetched.
BATCH_BYTES = 32_000_000


def resize_image(data: bytes, size: int) -> tuple[bytes, int, int]:
    """Fit an image into ``size`` by ``size`` pixels on a white ground, as JPEG; with its original width and height.

    Needs Pillow on the executors; without it every image counts as not resized.
    """
    from PIL import Image, ImageOps

    with Image.open(io.BytesIO(data)) as image:
        width, height = image.size
        out = io.BytesIO()
        ImageOps.pad(image.convert("RGB"), (size, size), color="white").save(out, "JPEG", quality=95)
    return out.getvalue(), width, height


def ascii_address(url: str) -> str:
    """The URL as it is requested: spaces and letters beyond ASCII escaped, such a host name in its ASCII form."""
    parts = urlsplit(url)
    host = parts.netloc if parts.netloc.isascii() else parts.netloc.encode("idna").decode("ascii")
    path, query = (quote(part, safe="%/:=&?~+!$,;'@()*[]") for part in (parts.path, parts.query))
    return urlunsplit((parts.scheme, host, path, query, ""))


def _fetch_one(url: str | None, timeout: float, image_size: int, transform: Callable | None):
    """``(status, error_message, width, height, image)`` for one URL."""
    if url is None:
        return FAILED_DOWNLOAD, "no url", None, None, None
    try:
        with urllib.request.urlopen(ascii_address(url), timeout=timeout) as r:
            data = r.read()
    except Exception as e:
        return FAILED_DOWNLOAD, str(e) or type(e).__name__, None, None, None
    return _resized(data, image_size, transform)


def _resized(data: bytes, image_size: int, transform: Callable | None):
    """The same for the bytes that a URL returned."""
    if transform is None:
        return SUCCESS, None, None, None, data
    try:
        image, width, height = transform(data, image_size)
    except Exception as e:
        return FAILED_RESIZE, str(e) or type(e).__name__, None, None, None
    return SUCCESS, None, int(width), int(height), image


def fetch_images(
    keyed: DataFrame,
    threads: int = 64,
    image_size: int = 256,
    transform: Callable[[bytes, int], tuple[bytes, int, int]] | None = None,
    timeout: float = 10.0,
) -> DataFrame:
    """Fetch ``url`` for every row of ``key, tar_name, url, caption``; one result row per input row.

    ``transform(data, image_size)`` returns ``(image bytes, width, height)``
    and may raise to reject an image (``failed_to_resize``); without it the
    bytes are kept as fetched.  A failed fetch keeps its key with status
    ``failed_to_download`` and the error text, and later becomes a gap.  At most
    ``threads`` fetches run at once in each task, and images are handed on by
    their size in bytes, so a task holds few of them.
    """

    def fetched(pool: ThreadPoolExecutor, rows: list[dict]) -> Iterator[dict]:
        """Results in row order; at most twice as many as threads are under way or waiting."""
        begun: deque = deque()
        for row in rows:
            begun.append((row, pool.submit(_fetch_one, row["url"], timeout, image_size, transform)))
            if len(begun) >= 2 * threads:
                yield finished(*begun.popleft())
        while begun:
            yield finished(*begun.popleft())

    def finished(row: dict, result: Future) -> dict:
        values = dict(zip(RESULT, result.result()))
        return row | values | {"fetched_at": datetime.now(timezone.utc).replace(tzinfo=None)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_workers=int(threads)) as pool:
            for batch in batches:
                done, size = [], 0
                for row in fetched(pool, batch.to_pylist()):
                    done.append(row)
                    size += len(row["image"] or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(done, FETCHED)
                        done, size = [], 0
                yield pa.RecordBatch.from_pylist(done, FETCHED)

    return keyed.select("key", "tar_name", "url", "caption").mapInArrow(run, FETCH_SCHEMA)


def stored_images(keyed: DataFrame, responses: DataFrame, image_size: int = 256, transform: Callable | None = None) -> DataFrame:
    """The result of :func:`fetch_images`, from ``responses`` (``url, body``) that are already at hand.

    A URL is looked up without its outer white space; one that has no response
    gets ``failed_to_download``.  The responses are written first, so that a URL
    named by very many rows can be split where they are joined.
    """
    bodies = written_table(responses.select(F.col("url").alias("_url"), "body"))
    rows = keyed.select("key", "tar_name", "url", "caption").join(bodies, strip_outer_space("url") == F.col("_url"), "left").drop("_url")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        missing = (FAILED_DOWNLOAD, "no stored response", None, None, None)
        for batch in batches:
            done, size = [], 0
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                body = row.pop("body")
                result = missing if body is None else _resized(body, image_size, transform)
                done.append(row | dict(zip(RESULT, result)) | {"fetched_at": datetime.now(timezone.utc).replace(tzinfo=None)})
                size += len(done[-1]["image"] or b"")
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(done, FETCHED)
                    done, size = [], 0
            yield pa.RecordBatch.from_pylist(done, FETCHED)

    return rows.mapInArrow(run, FETCH_SCHEMA)


def _model_of(job: str, make_model: Callable[[], Callable]) -> Callable:
    """The model of a job, made when a worker first needs it; models of earlier jobs are let go."""
    import sys

    # Functions reach workers by value, so what is to outlive a task is kept at the interpreter.
    held = sys.__dict__.setdefault("_shardalign_models", {})
    if job not in held:
        held.clear()
        held[job] = make_model()
    return held[job]


def embed_batches(
    samples: DataFrame,
    make_model: Callable[[], Callable[[list[bytes]], np.ndarray]],
    batch_size: int = 256,
    dim: int | None = None,
    image_col: str = "image",
) -> DataFrame:
    """Add ``embedding`` (``ARRAY<FLOAT>``) computed by a model over ``image_col`` in batches.

    ``make_model()`` is called once in each Python worker, which keeps the model
    for the tasks that follow, and returns ``encode(images) ->
    array of shape (len(images), dim)``.  Rows reach the model in chunks of at
    most ``batch_size``; the result of a row does not depend on its batch.
    """

    job = uuid.uuid4().hex

    @F.pandas_udf("array<float>")
    def encode(images: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _model_of(job, make_model)
        for s in images:
            out = []
            values = s.tolist()
            for lo in range(0, len(values), int(batch_size)):
                chunk = values[lo : lo + int(batch_size)]
                vecs = np.asarray(model(chunk), dtype=np.float32)
                if dim is not None and vecs.shape[1:] != (int(dim),):
                    raise ValueError(f"model returned shape {vecs.shape}, expected (n, {dim})")
                out.extend(list(v) for v in vecs)
            yield pd.Series(out)

    return samples.withColumn("embedding", encode(F.col(image_col)))

"""The download and embedding jobs from a CSV list on disk to row-aligned file pairs."""

from __future__ import annotations

import os
import uuid

import numpy as np
import pytest

from shardalign.operators import ingest
from shardalign.operators.ingest import embed_batches
from shardalign.plans.image_jobs import download_images, embed_tars
from shardalign.sources.csv_records import read_csv_lists
from shardalign.sources.inference_output import read_inference_output


def _halved(data: bytes, size: int) -> tuple[bytes, int, int]:
    if data.startswith(b"bad"):
        raise ValueError("cannot decode image")
    return data[: len(data) // 2], len(data), size


def _length_model():
    return lambda images: np.array([[len(i), i[0]] for i in images], np.float32)


def test_from_list_to_file_pairs(spark, scratch, monkeypatch):
    # Small enough that each image is handed on by itself.
    monkeypatch.setattr(ingest, "BATCH_BYTES", 10)
    lines = ["url,caption"]
    for i in range(12):
        name = "a b ü.jpg" if i == 6 else f"{i}.jpg"
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(b"bad" if i == 4 else bytes([i + 1]) * (2 * i + 20))
        lines.append(f'file://{scratch}/{name},"image ""{i}"", of a list"')
    lines[8] = f"file://{scratch}/missing.jpg,"
    lines.insert(3, ",no address")
    with open(f"{scratch}/list.csv", "w") as f:
        f.write("\n".join(lines))

    options = {"threads": 2, "transform": _halved, "local_files": True}
    status = download_images(spark, f"{scratch}/list.csv", f"{scratch}/out", samples_per_shard=10, **options).collect()
    got = {r.key: r for r in status}
    assert sorted(got) == [f"{n // 10:05d}{n % 10}" for n in range(13)]
    failed = {k: r.status for k, r in got.items() if r.status != "success"}
    assert failed == {"000002": "failed_to_download", "000005": "failed_to_resize", "000008": "failed_to_download"}
    assert got["000002"].error_message == "empty_url"
    assert got["000003"].caption == 'image "2", of a list' and got["000003"].width == 24

    pairs = embed_tars(spark, f"{scratch}/out/tars", f"{scratch}/emb", _length_model, 2, num_shards=3, batch_size=4).collect()
    assert sum(r.n_rows for r in pairs) == 10
    back = read_inference_output(spark, f"{scratch}/emb/img_emb", f"{scratch}/emb/metadata")
    keys = {(r.file_name.split("_")[-1].split(".")[0], r.row_pos): (r.image_path, r.url) for r in back.metadata.collect()}
    vectors = {(r.file_name.split("_")[-1].split(".")[0], r.row_pos): list(r.embedding) for r in back.vectors.collect()}
    found = {keys[at][0]: vectors[at] for at in keys}
    assert found == {k: [len(r.image), r.image[0]] for k, r in got.items() if r.status == "success"}
    assert {url for _, url in keys.values()} == {r.url for r in got.values() if r.status == "success"}


def test_requested_addresses():
    assert ingest.ascii_address("http://bücher.example:80/ä b?q=%20é#top") == "http://xn--bcher-kva.example:80/%C3%A4%20b?q=%20%C3%A9"
    assert ingest.ascii_address("https://a.example/x/1.jpg?w=2&h=3") == "https://a.example/x/1.jpg?w=2&h=3"


def _csv(header: str, records: list[tuple[str, str]], quote_all: bool, end: str) -> bytes:
    def field(text: str) -> str:
        return '"' + text.replace('"', '""') + '"' if quote_all or set(text) & set(',"\r\n') else text

    return (header + end + "".join(f"{field(a)},{field(b)}{end}" for a, b in records)).encode()


@pytest.mark.parametrize("split", [7, 64, 1 << 20])
def test_records_are_found_wherever_a_file_is_cut(spark, scratch, split):
    # Made-up captions with everything that may stand in a quoted field.
    texts = ["", "plain", 'a "quoted" word', "two\nlines", 'three\r\nlines, ""', '"', "é 漢字", "x" * 90, '\n\n","\n']
    want = {}
    for number, (quote_all, end) in enumerate([(False, "\n"), (True, "\r\n"), (False, "\r\n")]):
        records = [(f"u{i}", texts[(i * (number + 1)) % len(texts)]) for i in range(40 * (number != 2))]
        with open(f"{scratch}/list_{number}.csv", "wb") as f:
            f.write(_csv('"url","caption"' if quote_all else "url,caption", records, quote_all, end))
        want |= {(f"list_{number}.csv", i): r for i, r in enumerate(records)}
    faults = {3: b"url,caption\na,b\nc\n", 4: b"url,text\na,b\n", 5: b'url,caption\na,"b\nc,d\n', 6: b'url,caption\na,b"c\n', 7: b"url,caption\na,\xff\n"}
    for number, content in faults.items():
        with open(f"{scratch}/list_{number}.csv", "wb") as f:
            f.write(content)
    lists = read_csv_lists(spark, scratch, split_bytes=split)
    assert {(r.path.rsplit("/")[-1], r.record_no): (r.first, r.second) for r in lists.records.collect()} == want
    assert [(r.path[-5], r.n_records) for r in lists.files.orderBy("file_index").collect()] == [("0", 40), ("1", 40), ("2", 0)]
    assert sorted(r.path[-5] for r in lists.rejected.collect()) == [*"34567"]


def test_one_model_per_worker(spark, scratch):
    def make_model():
        open(f"{scratch}/{uuid.uuid4().hex}", "w").close()
        return lambda images: np.array([[len(i), os.getpid()] for i in images], np.float32)

    df = spark.createDataFrame([(bytes(i),) for i in range(200)], "image binary").repartition(60)
    workers = {r.embedding[1] for r in embed_batches(df, make_model, dim=2).collect()}
    assert len(os.listdir(scratch)) == len(workers) < 60

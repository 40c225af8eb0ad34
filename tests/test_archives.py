"""Archive steps on scratch folders: downloads, safe unpacking and publishing without overwrites."""

from __future__ import annotations

import io
import os
import tarfile

from skyframe.sources import archives


def _status(df):
    return {r.target: r for r in df.collect()}


def test_download_skips_complete_and_replaces_partial(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    land = os.path.join(tmp_dir, "land")
    os.makedirs(src)
    os.makedirs(land)
    for name, size in (("a.avro.tar", 10), ("b.avro.tar", 20)):
        with open(os.path.join(src, name), "wb") as fh:
            fh.write(b"x" * size)
    with open(os.path.join(land, "a.avro.tar"), "wb") as fh:
        fh.write(b"x" * 10)
    with open(os.path.join(land, "b.avro.tar"), "wb") as fh:
        fh.write(b"x" * 5)
    plan = spark.createDataFrame(
        [(f"file://{src}/a.avro.tar", f"{land}/a.avro.tar", 10), (f"file://{src}/b.avro.tar", f"{land}/b.avro.tar", 20),
         (f"file://{src}/missing.avro.tar", f"{land}/missing.avro.tar", 3)], "url string, target string, length bigint")
    got = _status(archives.download_all(plan, partitions=2))
    assert got[f"{land}/a.avro.tar"].status == "present"
    assert got[f"{land}/b.avro.tar"].status == "downloaded" and os.path.getsize(f"{land}/b.avro.tar") == 20
    assert got[f"{land}/missing.avro.tar"].status.startswith("failed")
    assert not os.path.exists(f"{land}/missing.avro.tar")


def _tar(path, members):
    with tarfile.open(path, "w") as tar:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
        link = tarfile.TarInfo("link.avro")
        link.type = tarfile.SYMTYPE
        link.linkname = "/etc/passwd"
        tar.addfile(link)


def test_unpack_rejects_unsafe_members_and_skips_done(spark, tmp_dir):
    land = os.path.join(tmp_dir, "land")
    os.makedirs(land)
    # Made-up archive: the hourly member, a text file, a path escaping the folder and a symbolic link.
    archive = os.path.join(land, "states_2031-05-10-01.avro.tar")
    _tar(archive, [("states_2031-05-10-01.avro", b"avro"), ("README.txt", b"read"), ("../escape.txt", b"bad")])
    plan = spark.createDataFrame([(archive, archive[:-4])], "archive string, target string")
    first = _status(archives.unpack_all(plan, partitions=1))[archive[:-4]]
    assert first.status.startswith("unpacked") and "2 unsafe" in first.status
    assert open(archive[:-4], "rb").read() == b"avro" and os.path.exists(os.path.join(land, "README.txt"))
    assert not os.path.exists(os.path.join(tmp_dir, "escape.txt"))
    assert not os.path.islink(os.path.join(land, "link.avro"))
    assert _status(archives.unpack_all(plan, partitions=1))[archive[:-4]].status == "present"


def test_publish_never_overwrites(spark, tmp_dir):
    land = os.path.join(tmp_dir, "land")
    bucket = os.path.join(tmp_dir, "bucket")
    os.makedirs(land)
    os.makedirs(bucket)
    for name in ("h1.avro", "h2.avro"):
        with open(os.path.join(land, name), "wb") as fh:
            fh.write(b"new")
    with open(os.path.join(bucket, "h2.avro"), "wb") as fh:
        fh.write(b"")
    plan = spark.createDataFrame([(f"{land}/h1.avro", f"{bucket}/h1.avro", 3), (f"{land}/h2.avro", f"{bucket}/h2.avro", 3)],
                                 "local_path string, bucket_path string, length bigint")
    got = {r.target: r.status for r in archives.publish_all(plan, partitions=2).collect()}
    assert got == {f"{bucket}/h1.avro": "published", f"{bucket}/h2.avro": "exists"}
    assert open(f"{bucket}/h2.avro", "rb").read() == b"" and open(f"{bucket}/h1.avro", "rb").read() == b"new"

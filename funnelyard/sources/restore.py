"""Extract a file archive into a landing folder, for reprocessing or for use by other tools."""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql.functions import col, concat_ws, regexp_extract, sha2, when

from funnelyard.filesystem import qualify_uri, make_folder
from funnelyard.sources.landing import DATASETS, FileArchive, LandingFolder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def restore_files(
    archive: FileArchive, folder: str, datasets: Sequence[str] = DATASETS
) -> LandingFolder:
    """Write every archived file to `<folder>/<dataset>/`. Reruns and retries are idempotent.

    A file keeps its name if its path is exactly `<dataset>/<safe name>`. Other files are named after the
    hash of their path, which prevents path traversal and names that Spark would skip as hidden.
    """
    files_df = archive.table.filter(col("dataset").isin(*datasets))
    # Arrow uses the s3:// scheme where Hadoop uses s3a://.
    uri = qualify_uri(files_df.sparkSession, folder).replace("s3a://", "s3://", 1)
    for dataset in datasets:
        make_folder(files_df.sparkSession, f"{folder}/{dataset}")
    file_name = regexp_extract(
        "file_path", r"/([A-Za-z0-9][\w-]{0,199}\.(?:csv|jsonl?|xlsx))\z", 1
    )
    is_safe_path = (file_name != "") & (
        col("file_path") == concat_ws("/", "dataset", file_name)
    )
    target_path = concat_ws(
        "/", "dataset", when(is_safe_path, file_name).otherwise(sha2("file_path", 256))
    )
    output_df = files_df.select(target_path.alias("target"), "file_bytes")
    output_df.mapInArrow(partial(_write, uri=uri), "target string").write.format(
        "noop"
    ).save(mode="append")
    return LandingFolder(files_df.sparkSession, folder)


def _write(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
    for batch in batches:
        for target_path, content in zip(*batch.columns, strict=True):
            with file_system.open_output_stream(
                f"{root}/{target_path}", compression=None
            ) as file:
                file.write(content.as_buffer())
        yield batch.select(["target"])

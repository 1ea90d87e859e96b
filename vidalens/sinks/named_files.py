"""Write small files with stable names for users and dashboards, instead of Spark part files.

Executors write to a hidden staging directory. Each completed file is then renamed into place, so
readers see either the old file or the new one.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame

from vidalens.files import Files, escape_glob

logger = logging.getLogger(__name__)


def write_single_file(
    df: DataFrame, path: str, file_format: str, **options: str | bool
) -> None:
    """Write a small DataFrame to a single file at ``path``, preserving row order."""
    fs = Files(df.sparkSession, path)
    with fs.staging_folder(path.rpartition("/")[0] or ".") as staging_dir:
        df.coalesce(1).write.save(staging_dir, file_format, mode="append", **options)
        (part_file,) = fs.glob(f"{escape_glob(staging_dir)}/part-*")
        fs.move(part_file, path)
    logger.info("saved %s", path)


def write_record_files(
    records: DataFrame, output_dir: str, stem: Column, *columns: Column
) -> list[str]:
    """Write ``columns`` of each record, with a header, to the UTF-8 file ``<stem>.csv``.

    Returns the names of the files written.
    """
    fs = Files(records.sparkSession, output_dir)
    partitioned_df = records.select(stem.alias("stem"), *columns).repartition("stem")
    with fs.staging_folder(output_dir) as staging_dir:
        writer = partitioned_df.write.partitionBy("stem")
        writer.csv(
            staging_dir, mode="append", header=True, encoding="UTF-8", emptyValue=""
        )
        part_files = fs.glob(f"{escape_glob(staging_dir)}/stem=*/part-*")
        file_names = [
            f"{path.split('/')[-2].removeprefix('stem=')}.csv" for path in part_files
        ]
        for path, file_name in zip(part_files, file_names):
            fs.move(path, f"{output_dir}/{file_name}")
    logger.info("saved %d records in %s", len(file_names), output_dir)
    return file_names

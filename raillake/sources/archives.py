"""Extract zip archives on the executors."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Collection
from urllib.parse import unquote
from zipfile import ZipFile

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from raillake.runtime import new_scratch_folder
from raillake.sources.files import Files


def unzip(spark: SparkSession, archive: str, names: Collection[str]) -> dict[str, str]:
    """Extract the members with the given base names to shared scratch space and return their paths by name.

    Compressed members are not splittable, so each is streamed by a single task. The extracted
    file can then be read in parallel. Missing members are omitted from the result.
    """
    folder = new_scratch_folder(spark, "unzipped")
    source_uri = Files(spark, archive).uri(archive)
    target_uri = Files(spark, folder).uri(folder)

    def extract_member(name: str) -> list[tuple[str, str]]:
        source_fs, source_path = FileSystem.from_uri(source_uri)
        with (
            source_fs.open_input_file(source_path) as stream,
            ZipFile(stream) as zip_file,
        ):
            members = [
                member
                for member in zip_file.namelist()
                if member.split("/")[-1] == name
            ]
            if not members:
                return []
            # Each attempt writes to its own folder, so a retried task never sees a partial file.
            attempt_uri = f"{target_uri}/{uuid.uuid4().hex}"
            target_fs, target_path = FileSystem.from_uri(attempt_uri)
            target_fs.create_dir(target_path)
            with (
                zip_file.open(min(members, key=len)) as member_stream,
                target_fs.open_output_stream(f"{target_path}/{name}") as output_stream,
            ):
                shutil.copyfileobj(member_stream, output_stream)
        return [(name, f"{unquote(attempt_uri)}/{name}")]

    return dict(
        spark.sparkContext.parallelize(list(names), len(names))
        .flatMap(extract_member)
        .collect()
    )

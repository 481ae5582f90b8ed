"""Several outputs that change together.

A job that replaces one report and then fails at the next leaves readers with a mixture. Here new
contents are first staged in folders of their own, where no reader looks. Then one small file, the
manifest, names the folders that make up every output. Readers follow the newest manifest, so they
see all outputs as before or all as after, and a job that stops halfway changes nothing.

Layout under the root: ``parts/`` holds the staged folders and ``manifests/`` the numbered manifests.
An output may consist of several folders, so a history grows by one folder per publication and no
old file is rewritten. One job at a time may publish under a root; a second one fails.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rollbook.sinks.storage import list_children, read_small_file, write_small_file


class Publication:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[int]:
        names = list_children(self.spark, f"{self.root}/manifests")
        return sorted(int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit())

    def outputs(self) -> dict[str, list[str]]:
        """The folders of each published output, relative to the root."""
        versions = self.versions()
        if not versions:
            return {}
        return json.loads(read_small_file(self.spark, f"{self.root}/manifests/{versions[-1]}.json"))

    def stage(self, df: DataFrame, name: str) -> str:
        """Write the contents of an output where no reader sees them yet; returns their folder."""
        folder = f"parts/{name}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def publish(self, replaced: dict[str, str], appended: dict[str, str]) -> None:
        """Switch to staged folders: ``replaced`` outputs hold only theirs from now on, ``appended``
        ones hold theirs besides all earlier ones. Other outputs stay as they are."""
        versions, outputs = self.versions(), self.outputs()
        outputs |= {name: [folder] for name, folder in replaced.items()}
        outputs |= {name: [*outputs.get(name, []), folder] for name, folder in appended.items()}
        number = versions[-1] + 1 if versions else 1
        write_small_file(self.spark, f"{self.root}/manifests/{number}.json", json.dumps(outputs, indent=1))

    def read(self, name: str, schema: T.StructType | str) -> DataFrame:
        """An output as last published; no rows before the first time."""
        folders = self.outputs().get(name, [])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])

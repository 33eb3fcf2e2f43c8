"""Parquet tables whose parts are replaced whole, by versions that readers see at once or not at all.

A part holds the rows with one value of a column, such as a day. A new version writes
only the parts that change, into a fresh folder, and then an index file that names the
folder of every part. The index appears by a rename, so a reader gets a part's old files
or its new ones, and a writer that is lost midway leaves the table as it was. Old files stay,
so readers that have begun can finish, and earlier versions can be read again.
"""

from __future__ import annotations

import json
import uuid
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.sources.tables import exists, file_system


class PartTable:
    """A table under ``root`` with columns ``schema``, split by column ``part``: short texts such as days or numbers, never null.

    Versions are whole numbers. The index has one entry for each part, so parts should
    number thousands, not millions. One job writes at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str, part: str):
        self.spark, self.root, self.part = spark, root.rstrip("/"), part
        layout = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.schema = T.StructType([f for f in layout.fields if f.name != part])

    def versions(self) -> list[int]:
        """All versions that were committed, in rising order."""
        if not exists(self.spark, f"{self.root}/index"):
            return []
        fs, path = file_system(self.spark, f"{self.root}/index")
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def index(self, before: int | None = None) -> dict[str, dict]:
        """What the latest version (below ``before``) knows of each part: its ``folder`` and the writer's notes."""
        known = [v for v in self.versions() if before is None or v < before]
        if not known:
            return {}
        text = self.spark.read.text(f"{self.root}/index/{known[-1]}.json", wholetext=True).first()[0]
        return json.loads(text)

    def read(self, parts: Iterable[str] | None = None, *, before: int | None = None) -> DataFrame:
        """Rows of the latest version (below ``before``), of all parts or the given ones."""
        index = self.index(before)
        return self.load([index[p]["folder"] for p in (index if parts is None else parts) if p in index])

    def load(self, folders: Iterable[str]) -> DataFrame:
        """Rows of the given folders, committed or not."""
        layout = T.StructType([*self.schema.fields, T.StructField("_part", T.StringType())])
        paths = [f"{self.root}/{folder}" for folder in folders]
        if paths:
            found = self.spark.read.schema(layout).option("basePath", self.root).parquet(*paths)
        else:
            found = self.spark.createDataFrame([], layout)
        return found.select(*self.schema.names, F.col("_part").alias(self.part))

    def write(self, rows: DataFrame) -> dict[str, str]:
        """Store ``rows`` where no reader looks yet; returns the folder of each part for ``commit``."""
        run = f"run={uuid.uuid4().hex}"
        rows.select(*self.schema.names, F.col(self.part).alias("_part")).write.partitionBy("_part").parquet(f"{self.root}/{run}")
        fs, path = file_system(self.spark, f"{self.root}/{run}")
        names = [status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory()]
        return {name.removeprefix("_part="): f"{run}/{name}" for name in names}

    def commit(self, version: int, replaced: Iterable[str], folders: dict[str, str], notes: dict[str, dict] | None = None) -> None:
        """Make ``version``: the one before it, with the ``replaced`` parts as they lie in ``folders`` (gone where absent).

        A version that exists stays as it is, so a step that is run again after a restart changes nothing.
        """
        index = self.index(before=version)
        for part in replaced:
            index.pop(part, None)
        index.update({part: {**(notes or {}).get(part, {}), "folder": folder} for part, folder in folders.items()})
        fs, draft = file_system(self.spark, f"{self.root}/index/{uuid.uuid4().hex}.draft")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(index), "utf-8"))
        stream.close()
        _, final = file_system(self.spark, f"{self.root}/index/{version}.json")
        if not fs.exists(final) and not fs.rename(draft, final):
            raise OSError(f"version {version} of {self.root} could not be committed")

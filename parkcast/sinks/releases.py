"""Sharded per-park documents that a web page can fetch without Spark or directory listings.

The `current.json` manifest always describes the latest complete release. A client looks up the
shard file for `site_id mod shards`, then finds the line with its `site_id` in that file. With `n`
parks, the manifest and each shard have about `sqrt(n)` entries.
"""

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from parkcast.files import Folder
from parkcast.sinks.formats import JSON
from parkcast.sinks.tables import ROWS, StoredTable

POINTER_FILE = "current.json"


def release(folder: Folder, parks: DataFrame) -> None:
    """Write one JSON line per `site_id`, updating the manifest only after the write completes."""
    num_shards = math.isqrt(parks.count()) + 1
    sharded_df = parks.withColumn("shard", pmod("site_id", lit(num_shards)))
    table = StoredTable(folder, JSON)
    table.replace(sharded_df.repartition("shard"), ["shard"])
    data_path = f"{table.versions()[0].folder.name}/{ROWS}"
    shard_files = {
        shard: [
            f"{data_path}/shard={shard}/{name}"
            for name in names
            if name.endswith(".json")
        ]
        for shard in range(num_shards)
        for names in [(folder / data_path / f"shard={shard}").names_descending()]
    }
    folder.create_text(
        POINTER_FILE, json.dumps({"shards": num_shards, "files": shard_files})
    )


def read_current(folder: Folder, schema: StructType) -> DataFrame:
    """Read all shard files listed in the current manifest."""
    shard_files = json.loads(folder.read_text(POINTER_FILE))["files"]
    paths = [(folder / name).path for names in shard_files.values() for name in names]
    return folder.spark.read.json(paths, schema)

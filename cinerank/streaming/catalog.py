"""Keep the catalog current while title, alternative-title and rating rows arrive.

Each of the three inputs is read as a stream. A micro-batch of one input is
appended to that input's landing table as its own folder, named by batch id
and written with ``overwrite``, so a replayed batch replaces its own folder
instead of adding rows twice. The catalog is then rebuilt from the landing
tables and written as a whole: the runtime median is global, so any new
row can change every imputed value and a rebuild is the exact answer. A run over
the rows at hand publishes once, when all inputs have landed; streams that keep
running publish after each batch, one at a time.
The final catalog equals the batch catalog over all rows received.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators.catalog import build_catalog
from cinerank.sources.tables import bind_by_name, ddl
from cinerank.streaming.profiles import _run

INPUTS = ("movies", "akas", "ratings")


class CatalogLanding:
    """Landing folders of the three catalog inputs and the rebuilt catalog."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/catalog"
        self.publishing = Lock()

    def landing(self, name: str) -> str:
        return f"{self.root}/landing/{name}"

    def append(self, name: str, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.landing(name)}/batch={batch_id:010d}")

    def read_input(self, name: str) -> DataFrame:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.landing(name))
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return self.spark.createDataFrame([], ddl(name))
        return bind_by_name(self.spark.read.parquet(self.landing(name)), name)

    def rebuild(self) -> DataFrame:
        movies, akas, ratings = (self.read_input(n) for n in INPUTS)
        return build_catalog(movies, akas, ratings)

    def publish(self) -> None:
        """Write the catalog over all landed rows as the table at ``path``."""
        with self.publishing:
            self.rebuild().write.mode("overwrite").parquet(self.path)


def refresh_catalog(spark: SparkSession, sources: dict[str, str], root: str, checkpoint_root: str,
                    files_per_batch: int | None = None, available_now: bool = True):
    """Run one stream per input, land its rows and publish the catalog over them."""
    landing = CatalogLanding(spark, root)
    queries = []
    for name in INPUTS:
        reader = spark.readStream.schema(ddl(name))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
        stream = bind_by_name(reader.parquet(sources[name]), name)

        def on_batch(batch: DataFrame, batch_id: int, name=name) -> None:
            landing.append(name, batch, batch_id)
            if not available_now:
                landing.publish()

        writer = stream.writeStream.foreachBatch(on_batch)
        queries.append(_run(writer, f"{checkpoint_root.rstrip('/')}/{name}", available_now))
    if available_now:
        # Also without new rows: an earlier run may have stopped between landing and publishing.
        landing.publish()
    return landing, queries

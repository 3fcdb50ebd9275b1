"""Token totals that follow the corpus: each batch of changes adds signed deltas."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchscope.llm.tokens import broadcast_ranks, encoding, token_ids

GROUP = ["source", "lang", "tokenizer"]
LEDGER = "doc_id {id}, source string, lang string, tokenizer string, documents long, tokens long, batch string"
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long, batch string"


class TokenCounts:
    """Totals of documents and tokens by source, language and tokenizer version, kept in a folder.

    ``ledger`` holds what each batch changed for each document, ``totals`` the
    sums of the same changes; both have a folder per batch. A batch counts once
    its totals are written. Applying it again then does nothing, and a batch
    that broke off before is replaced as a whole.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "long"):
        self.spark, self.path = spark, path
        self._ledger = LEDGER.format(id=id_type)

    def _folder(self, name: str):
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _table(self, name: str, schema: str) -> DataFrame:
        """The finished batches of a table; what a broken-off batch left behind is not read."""
        done = self.batches()
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}").where(F.col("batch").isin(done))

    def batches(self) -> list[str]:
        """Names of all batches that count."""
        folder, fs = self._folder("totals")
        if not fs.exists(folder):
            return []
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        return [b for b in (n.removeprefix("batch=") for n in names if n.startswith("batch=")) if self.applied(b)]

    def applied(self, batch: str) -> bool:
        done, fs = self._folder(f"totals/batch={batch}/_SUCCESS")
        return fs.exists(done)

    def apply(
        self, changes: DataFrame, batch: str, tokenizer: str = "byte_bpe_50k", tokenizer_dir: str | None = None,
    ) -> bool:
        """Count a batch of changes; False if it was applied before.

        ``changes`` has doc_id, text, source and lang: the new state of each
        inserted or revised document. Where an optional column ``deleted`` is
        true, the document goes. Of several rows for one doc_id in a batch, a
        deletion wins, then the largest token count, source and lang. Null text
        has no tokens, and null ids, sources and languages are values like any
        other. Each tokenizer version keeps its own counts.
        """
        if not batch.replace("-", "").replace("_", "").isalnum():
            raise ValueError("a batch name holds letters, digits, - and _ only")
        if self.applied(batch):
            return False
        ranks = broadcast_ranks(self.spark, tokenizer_dir)

        @F.arrow_udf("long")
        def n_tokens(texts: pa.Array) -> pa.Array:
            encoder = encoding(ranks)
            return pa.array([len(token_ids(encoder, text.as_py())) for text in texts], pa.int64())

        deleted = F.coalesce("deleted", F.lit(False)) if "deleted" in changes.columns else F.lit(False)
        state = F.struct(deleted.alias("deleted"), n_tokens("text").alias("tokens"), "source", "lang")
        new = changes.select("doc_id", state.alias("state")).groupBy("doc_id").agg(F.max("state").alias("state"))
        before = (
            self._table("ledger", self._ledger)
            .where((F.col("batch") != batch) & (F.col("tokenizer") == tokenizer))
            .groupBy("doc_id", *GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0")
        )
        touched = changes.select(F.col("doc_id").alias("_changed")).distinct()
        taken = before.join(touched, F.col("doc_id").eqNullSafe(F.col("_changed")), "left_semi").select(
            "doc_id", *GROUP, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens")
        )
        added = new.where("NOT state.deleted").select(
            "doc_id", "state.source", "state.lang", F.lit(tokenizer).alias("tokenizer"),
            F.lit(1).cast("long").alias("documents"), "state.tokens",
        )
        ledger = f"{self.path}/ledger/batch={batch}"
        added.unionByName(taken).write.mode("overwrite").parquet(ledger)
        (
            self.spark.read.parquet(ledger).groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .write.mode("overwrite").parquet(f"{self.path}/totals/batch={batch}")
        )
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, lang and tokenizer; groups without documents are left out."""
        return (
            self._table("totals", TOTALS).groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")
        )

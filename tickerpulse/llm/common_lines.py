"""Remove lines that many documents share, such as menus, notices and footers.

How many documents hold each line is kept in runs, folders of line hashes in sorted order. A new batch is
merged against the runs: lines already known as common are left out, and the others become a run of their own.
Once ``FANOUT`` runs cover equally many batches, one run of the next level replaces them, so that a corpus of n
batches has about log(n) runs and no line is rewritten more often than that. Only DataFrame functions are used.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.llm.tables import ascii_lower, free_name, row_key, written
from tickerpulse.sources.store import workspace
from tickerpulse.sources.tables import read_table

LEAST = 10
FANOUT = 4
#: Batches in which a corpus that comes as one table is added.
BATCHES = 4
#: A line that makes up more than one in ``SHARES`` of all lines is joined by broadcast. There are fewer than ``SHARES``.
SHARES = 1_000

RUN = "line long, docs long"
ADDED = ("n_lines", "n_dropped")


class LineRuns:
    """How many documents hold each line, as sorted runs in ``folder``.

    The folder can be opened again later, by another session too. A run's name says which batches it covers, and a
    run counts once its write is complete; runs that a wider one covers are no longer read.
    """

    def __init__(self, spark: SparkSession, folder: str, least: int = LEAST):
        self.spark, self.folder, self.least = spark, folder.rstrip("/"), least

    def runs(self) -> list[tuple[int, int, str]]:
        """First batch, last batch and path of each run in use, in order."""
        done = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/*/_SUCCESS")
        files = done.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).globStatus(done) or ()
        found = [f.getPath().getParent() for f in files]
        spans = [(*map(int, path.getName().split("-")[:2]), path.toString()) for path in found]
        used: list[tuple[int, int, str]] = []
        for run in sorted(spans, key=lambda r: (r[0], -r[1])):
            if not used or run[1] > used[-1][1]:
                used.append(run)
        return used

    def _merged(self, runs: list[tuple[int, int, str]]) -> DataFrame:
        return (reduce(DataFrame.unionByName, [self.spark.read.schema(RUN).parquet(path) for *_, path in runs])
                .groupBy("line").agg(F.sum("docs").alias("docs")))

    def _write(self, run: DataFrame, first: int, last: int) -> None:
        run.sortWithinPartitions("line").write.parquet(f"{self.folder}/{first}-{last}-{uuid.uuid4().hex[:8]}")

    def common(self) -> DataFrame:
        """``line`` and ``docs`` of the lines that ``least`` documents or more are known to hold."""
        runs = self.runs()
        return (self._merged(runs).where(F.col("docs") >= self.least) if runs
                else self.spark.createDataFrame([], RUN))

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row for each document and different ``line``."""
        new, runs = lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs")), self.runs()
        if runs:
            new = new.hint("merge").join(self.common(), "line", "left_anti")
        number = runs[-1][1] + 1 if runs else 0
        self._write(new, number, number)
        while len(runs := self.runs()) >= FANOUT and len({b - a for a, b, _ in runs[-FANOUT:]}) == 1:
            self._write(self._merged(runs[-FANOUT:]), runs[-FANOUT][0], runs[-1][1])


def line_hashes(text: Column) -> Column:
    """A hash for each line of ``text``, without white space around it and with A-Z lower-cased; null for blank lines."""
    def hashed(line: Column) -> Column:
        bare = F.btrim(line, F.lit(" \t\n\v\f\r"))
        return F.when(bare != "", F.xxhash64(bare))

    return F.transform(F.split(ascii_lower(text), "\n"), hashed)


def drop_common_lines(docs: DataFrame, least: int = LEAST, runs: LineRuns | None = None) -> DataFrame:
    """Remove each line that ``least`` documents or more hold, in all of them.

    Lines are what ``\\n`` separates; they are equal if they are after white space at both ends is cut and A-Z is
    lower-cased. Blank lines always stay. Returns all columns of ``docs`` with the other lines in ``text``, and
    the counts ``n_lines`` (before) and ``n_dropped``, which replace columns of those names. An empty text is one
    blank line; a null text counts as one too and stays null. Rows equal in ``doc_id`` and ``text`` count as one
    document. With ``runs``, documents added to them earlier count too, and those of ``docs`` are added.
    """
    spark, docs = docs.sparkSession, docs.drop(*ADDED)
    runs = runs or LineRuns(spark, workspace(spark, "line-runs"), least)
    key, drops, parts = (free_name(docs, n) for n in ("line_key", "line_drops", "line_parts"))
    docs = docs.withColumn(key, row_key("doc_id", "text"))
    lines = written(docs.select(F.col(key).alias("key"), F.posexplode(line_hashes(F.col("text"))).alias("at", "line"))
                    .where("line is not null"), "lines")
    for batch in range(BATCHES):
        runs.add(lines.where(F.pmod("key", F.lit(BATCHES)) == batch).select("key", "line").distinct())

    common = written(runs.common(), "common-lines")
    often = F.broadcast(common.where(F.col("docs") > lines.count() / SHARES))
    hits = lines.join(often, "line", "left_semi").unionByName(
        lines.join(often, "line", "left_anti").join(common, "line", "left_semi"))
    found = hits.groupBy(F.col("key").alias(key)).agg(F.sort_array(F.collect_set("at")).alias(drops))
    # What stays lies between two dropped lines, the start or the end.
    split = docs.join(found, key, "left").withColumn(parts, F.split(F.coalesce("text", F.lit("")), "\n"))
    starts = F.concat(F.array(F.lit(-1)), drops)
    stays = F.flatten(F.transform(F.concat(drops, F.array(F.size(parts))), lambda end, i: F.slice(
        parts, F.get(starts, i) + 2, end - F.get(starts, i) - 1)))
    text = F.when(F.col(drops).isNull(), F.col("text")).otherwise(F.array_join(stays, "\n"))
    return split.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns if c != key],
                        F.size(parts).cast("long").alias("n_lines"),
                        F.coalesce(F.size(drops), F.lit(0)).cast("long").alias("n_dropped"))


def common_line_report(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without lines that ten documents or more hold, as counts and a digest."""
    out = drop_common_lines(read_table(spark, root, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))

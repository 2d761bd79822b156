"""Incremental line-level deduplication across documents.

A line's deduplication key is the line with surrounding whitespace trimmed and A-Z lowercased. The index
stores a 128-bit hash of each key and its owning document in sorted runs. Each batch is anti-joined against
the runs with a sort-merge join, and its new keys are written as a level-0 run. Once a level has ``fanout``
runs, they are compacted into one run at the next level, so a batch joins only a logarithmic number of runs.

Runs are bucketed Parquet tables sorted by hash, so joins and compactions do not shuffle them.
"""

import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from kerbstone.llm.corpus import (
    DOCUMENT_KEY,
    WHITESPACE,
    as_documents,
    left_join_results,
    lower_ascii,
    with_document_key,
    with_result_columns,
)
from kerbstone.operators.execution import checkpoint_to_parquet
from kerbstone.operators.scratch import SHUFFLE_CLEANUP_SETTINGS, Scratch
from kerbstone.session import default_settings
from kerbstone.sources.paths import matching_paths

# Always use bucketed scans, and let sort-merge joins reuse the sort order in which each bucket was written.
MERGE_SETTINGS = {
    **SHUFFLE_CLEANUP_SETTINGS,
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}
_RUN_NAME = re.compile(r"level(\d+)-batches(-?\d+)-(-?\d+)-buckets(\d+)-\w+")


@dataclass(frozen=True)
class IndexRun:
    """A sorted run of the keys first seen in batches ``first`` through ``last``."""

    path: str
    level: int
    first: int
    last: int
    buckets: int


@dataclass(frozen=True)
class LineIndex:
    """An index of line hashes, stored entirely as runs in ``folder``. Supports one writer at a time.

    A run becomes visible only once fully written, so an interrupted job can safely be retried. Runs
    superseded by compaction are ignored and left to the storage retention policy. Choose ``buckets``
    for the final size of the index, at 24 bytes per line.
    """

    spark: SparkSession
    folder: str
    buckets: int
    fanout: int = 4
    min_chars: int = 10

    def __post_init__(self):
        if self.fanout < 2:
            raise ValueError("A compaction must merge at least two runs")

    def add_batch(self, documents: DataFrame, batch_id: int) -> DataFrame:
        """Index the documents and return them deduplicated, as in ``drop_duplicate_lines``.

        A key is owned by the smallest ``doc_id`` in the earliest batch that contains it.
        Batch ids must increase. Replaying a batch is idempotent and returns the same result; submitting
        unseen lines under an earlier batch id raises ``ValueError``.
        """
        keyed_docs = with_document_key(as_documents(documents))
        with Scratch(self.spark) as scratch:
            lines = scratch.table(_hash_lines(keyed_docs, self.min_chars))
            self.add_lines(lines, batch_id)
            run = next(run for run in self.runs() if run.last >= batch_id)
            return _remove_lines(
                keyed_docs,
                _find_duplicate_lines(
                    lines, [self.read(run).where(col("batch") == batch_id)]
                ),
            )

    def add_lines(self, lines: DataFrame, batch_id: int) -> None:
        runs = self.runs()
        new_entries = (
            lines.groupBy("hash")
            .agg(F.min("doc_order").alias("owner"))
            .repartition(self.buckets, "hash")
        )
        for run in runs:
            new_entries = new_entries.join(
                self.read(run).hint("merge"), "hash", "left_anti"
            )
        if not runs or runs[-1].last < batch_id:
            self._write(
                new_entries.withColumn("batch", lit(batch_id).cast("long")),
                0,
                batch_id,
                batch_id,
            )
        elif not new_entries.isEmpty():
            raise ValueError(
                f"Batch {batch_id} has unseen lines, but the index has already reached {runs[-1].last}"
            )
        self._compact()

    def runs(self) -> list[IndexRun]:
        """Return the committed runs not superseded by compaction, oldest first."""
        paths = [
            marker.removesuffix("/_SUCCESS")
            for marker in matching_paths(self.spark, f"{self.folder}/*/_SUCCESS")
        ]
        matches = [(path, _RUN_NAME.fullmatch(path.split("/")[-1])) for path in paths]
        committed_runs = [
            IndexRun(path, *map(int, match.groups()))
            for path, match in matches
            if match
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def read(self, run: IndexRun) -> DataFrame:
        """Read a run as a bucketed table.

        Spark only gets bucketing metadata from the catalog. The DataFrame retains it after the table is dropped.
        """
        table_name = _generate_table_name()
        self.spark.sql(
            f"CREATE TABLE {table_name} (hash binary, owner long, batch long) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS OPTIONS (path {{path}})",
            path=run.path,
        )
        try:
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _compact(self) -> None:
        while (
            len(latest_runs := self.runs()[-self.fanout :]) == self.fanout
            and latest_runs[0].level == latest_runs[-1].level
        ):
            # Spark preserves bucketing across a union only with row-based execution, which the filter forces.
            run_dfs = [self.read(run).where(isnotnull("hash")) for run in latest_runs]
            merged = reduce(DataFrame.union, run_dfs).repartition(self.buckets, "hash")
            self._write(
                merged,
                latest_runs[0].level + 1,
                latest_runs[0].first,
                latest_runs[-1].last,
            )

    def _write(
        self, entries: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        table_name = _generate_table_name()
        path = f"{self.folder}/level{level}-batches{first_batch}-{last_batch}-buckets{self.buckets}-{uuid.uuid4().hex[:12]}"
        with default_settings(self.spark, MERGE_SETTINGS):
            entries.write.bucketBy(self.buckets, "hash").sortBy("hash").saveAsTable(
                table_name, "parquet", path=path
            )
        self.spark.sql(f"DROP TABLE {table_name}")


def drop_duplicate_lines(
    documents: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Deduplicate lines across documents, adding ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped``.

    Texts are split on line feeds; a null or empty text is a single empty line. For each key of at least
    ``min_chars`` code points, all occurrences in the smallest ``doc_id`` containing it are kept and the rest
    are dropped. Rows with the same id, including null, are not deduplicated against each other.
    Documents are processed in batches of ascending ids; the result does not depend on ``batches``.
    """
    spark = documents.sparkSession
    keyed_docs = with_document_key(as_documents(documents))
    boundaries = keyed_docs.approxQuantile(
        "doc_order", [step / batches for step in range(1, batches + 1)], 0.01
    )[:-1]
    batch_expr = sum(
        ((col("doc_order") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    with Scratch(spark) as scratch:
        lines = scratch.table(
            _hash_lines(keyed_docs, min_chars).withColumn("batch", batch_expr), "batch"
        )
        index = LineIndex(
            spark,
            scratch.path(),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            fanout,
        )
        for batch_id in range(len(boundaries) + 1):
            index.add_lines(lines.where(col("batch") == batch_id), batch_id)
        return _remove_lines(
            keyed_docs,
            _find_duplicate_lines(lines, [index.read(run) for run in index.runs()]),
        )


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    lines = documents.select(
        *DOCUMENT_KEY, posexplode(_split_lines()).alias("number", "line")
    )
    trimmed = btrim("line", lit(WHITESPACE))
    digest = substring(unhex(sha2(lower_ascii(trimmed), 256)), 1, 16)
    return lines.where(length(trimmed) >= min_chars).select(
        *DOCUMENT_KEY, "number", digest.alias("hash")
    )


def _find_duplicate_lines(lines: DataFrame, run_dfs: list[DataFrame]) -> DataFrame:
    """Return the line numbers to drop per document. Including the id in the join key avoids skew on common lines."""
    owners = reduce(DataFrame.union, run_dfs).select(
        struct("hash", "owner").alias("claim")
    )
    duplicates = lines.join(
        owners,
        struct("hash", col("doc_order").alias("owner")) == col("claim"),
        "left_anti",
    )
    return checkpoint_to_parquet(
        duplicates.groupBy(*DOCUMENT_KEY).agg(collect_set("number").alias("dropped"))
    )


def _remove_lines(documents: DataFrame, duplicates: DataFrame) -> DataFrame:
    df = left_join_results(documents.drop("text"), duplicates).withColumn(
        "text", coalesce("row.text", lit(""))
    )
    df = df.withColumn("lines", _split_lines())
    lines = col("lines")
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    deduplicated_text = array_join(transform(kept_indices, lambda i: lines[i]), "\n")
    return with_result_columns(
        df,
        {
            "kept_text": when(isnull("dropped"), col("text")).otherwise(
                deduplicated_text
            ),
            "n_lines": size(lines).cast("long"),
            "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
        },
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _generate_table_name() -> str:
    return f"line_run_{uuid.uuid4().hex}"

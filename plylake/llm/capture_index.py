"""Build a sorted index of archived captures with an external merge sort.

Each task sorts its captures into runs of CDXJ lines and splits them at shared range boundaries.
Each range partition is shuffled in blocks to one task, which merges it with a loser tree. Blocks
arrive in the order the merge consumes them (Knuth's forecasting), so the task buffers one block per
run. If the number of runs exceeds the fan-in, intermediate passes merge them into longer runs first.
Boundaries are full lines, so even a single URL's captures can be spread across many tasks.
"""

import bisect
import collections
import itertools
import math
import operator
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plylake.llm.frames import let
from plylake.runtime import Batches, compute_bound_partitions, map_batches
from plylake.scratch import ScratchDir

_LINES_PER_PART = 4_000_000
_SAMPLES_PER_PART = 32
_BLOCK_LINES = 256
_BATCH_LINES = 10_000
_BLOCK_SCHEMA = "part long, needed_after string, number long, run long, is_last boolean, lines string"
_MERGED_SCHEMA = pa.schema(
    {"part": pa.int64(), "number": pa.int64(), "line": pa.string()}
)
_INDEX_FIELDS_SCHEMA = (
    "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, "
    "payload_digest string, url string, file string, offset bigint, length bigint"
)
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www[0-9]*\.)?"
    r"([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
)


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style sort key, such as org,example)/path?a=1&b=2.

    Lowercases the URL, reverses the host, sorts the query parameters, and strips the scheme, user
    info, www prefix, default port, trailing slash and fragment. A null URL is treated as empty.
    """

    def build_key(normalized_url: Column) -> Column:
        host, port, path, query = (
            F.regexp_extract(normalized_url, _URL_PATTERN, group)
            for group in (1, 2, 3, 4)
        )
        sorted_query = F.array_join(
            F.array_sort(F.array_remove(F.split(query, "&"), "")), "&"
        )
        return F.concat(
            F.array_join(F.reverse(F.split(host, r"\.")), ","),
            F.regexp_replace(port, "^:(80|443)?$", ""),
            F.lit(")/"),
            F.btrim(path, F.lit("/")),
            F.regexp_replace(sorted_query, "^(?=.)", "?"),
        )

    return let(
        F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"[\x00-\x20]", "%20"),
        build_key,
    )


def loser_tree_merge(runs: list[Iterable[str]]) -> Iterator[str]:
    """Merge sorted runs with one comparison per level of a tournament tree.

    Each internal node stores the loser of its comparison. When the winning run advances, only the
    comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + num_runs) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _split_into_runs(blocks: Iterator[dict]) -> list[Iterator[str]]:
    """Split a block stream into one lazy line iterator per run.

    The stream must start with the first block of every run.
    """
    buffers = collections.defaultdict(collections.deque)
    for block in blocks:
        buffers[block["run"]].append(block)
        if block["number"]:
            break

    def iter_lines(run: int) -> Iterator[str]:
        while True:
            while not buffers[run]:
                next_block = next(blocks)
                buffers[next_block["run"]].append(next_block)
            current_block = buffers[run].popleft()
            yield from current_block["lines"].split("\n")
            if current_block["is_last"]:
                return

    return [iter_lines(run) for run in buffers]


def _chunk_into_blocks(lines: Iterator[str], part: int, run: int) -> Iterator[dict]:
    block_number = 0
    previous_line = ""
    block = list(itertools.islice(lines, _BLOCK_LINES))
    while block:
        next_block = list(itertools.islice(lines, _BLOCK_LINES))
        yield {
            "part": part,
            "needed_after": previous_line,
            "number": block_number,
            "run": run,
            "is_last": not next_block,
            "lines": "\n".join(block),
        }
        block_number = block_number + 1
        previous_line = block[-1]
        block = next_block


def _merge_runs_by_group(
    batches: Batches, *key: str
) -> Iterator[tuple[object, Iterator[str]]]:
    blocks = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
    for group_key, group_blocks in itertools.groupby(blocks, operator.itemgetter(*key)):
        yield group_key, loser_tree_merge(_split_into_runs(group_blocks))


def _longer_runs(blocks: DataFrame, fan_in: int, tasks: int) -> DataFrame:
    """Merge every `fan_in` consecutive runs of a range partition into one run."""

    def merge_runs(batches: Batches) -> Batches:
        for (part, run), lines in _merge_runs_by_group(batches, "part", "longer"):
            yield from (
                pa.RecordBatch.from_pylist([block])
                for block in _chunk_into_blocks(lines, part, run)
            )

    partitioned_df = (
        blocks.withColumn("longer", F.expr(f"run div {fan_in}"))
        .repartition(tasks, "part", "longer")
        .sortWithinPartitions("part", "longer", "needed_after", "number")
    )
    return map_batches(partitioned_df, merge_runs, _BLOCK_SCHEMA)


def external_merge_sort(
    lines: DataFrame,
    parts: int,
    run_lines: int = 200_000,
    fan_in: int = 512,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Sort the `line` column in ascending order, returning (part, number, line).

    Lines must be non-null and contain no line feeds. They are numbered from 0 within each of at
    most `parts` range partitions. A task sorts `run_lines` lines at a time and merges at most
    `fan_in` runs at a time. Intermediate runs are written to `scratch`.
    """
    if fan_in < 2:
        raise ValueError("A merge needs a fan-in of at least two.")
    spark = lines.sparkSession
    sampled_rows = (
        lines.orderBy(F.xxhash64("line")).limit(parts * _SAMPLES_PER_PART).collect()
    )
    sample = sorted(row.line for row in sampled_rows)
    boundaries = spark.sparkContext.broadcast(
        [sample[len(sample) * part // parts] for part in range(1, parts) if sample]
    )

    def partition_run(run: list[str], run_id: int) -> Iterator[dict]:
        offsets = [
            0,
            *(bisect.bisect_left(run, boundary) for boundary in boundaries.value),
            len(run),
        ]
        for part, (start, end) in enumerate(itertools.pairwise(offsets)):
            yield from _chunk_into_blocks(iter(run[start:end]), part, run_id)

    def sort_runs(batches: Batches) -> Batches:
        unsorted_lines = itertools.chain.from_iterable(
            batch["line"].to_pylist() for batch in batches
        )
        run_ids = itertools.count(TaskContext.get().partitionId() << 32)
        while run := sorted(itertools.islice(unsorted_lines, run_lines)):
            yield pa.RecordBatch.from_pylist(list(partition_run(run, next(run_ids))))

    def merge_runs(batches: Batches) -> Batches:
        for part, merged_lines in _merge_runs_by_group(batches, "part"):
            numbered_lines = enumerate(merged_lines)
            while chunk := list(itertools.islice(numbered_lines, _BATCH_LINES)):
                numbers, texts = map(list, zip(*chunk, strict=True))
                yield pa.record_batch(
                    [[part] * len(chunk), numbers, texts], _MERGED_SCHEMA.names
                )

    scratch = scratch or ScratchDir(spark, "runs")
    task_expr = "(run >> 32)"
    local_run_expr = f"run % {1 << 32}"
    blocks, max_ids = scratch.keep_measured(
        map_batches(lines.select("line"), sort_runs, _BLOCK_SCHEMA),
        task=f"coalesce(max({task_expr}), 0)",
        own_run=f"coalesce(max({local_run_expr}), 0)",
    )
    runs_per_task = max_ids["own_run"] + 1
    blocks = blocks.withColumn(
        "run", F.expr(f"{task_expr} * {runs_per_task} + {local_run_expr}")
    )
    num_runs = (max_ids["task"] + 1) * runs_per_task
    while num_runs > fan_in:
        blocks = scratch.keep(_longer_runs(blocks, fan_in, parts))
        num_runs = math.ceil(num_runs / fan_in)
    partitioned_df = blocks.repartitionById(parts, F.col("part").cast("int"))
    sorted_df = partitioned_df.sortWithinPartitions("part", "needed_after", "number")
    return map_batches(sorted_df, merge_runs, from_arrow_schema(_MERGED_SCHEMA))


def build_cdxj_lines(records: DataFrame) -> DataFrame:
    """Build a CDXJ `line` per record: URL key, 14-digit timestamp and the index fields as JSON."""
    fields_json = F.to_json(
        F.struct(*(field.split()[0] for field in _INDEX_FIELDS_SCHEMA.split(", ")))
    )
    timestamp = F.rpad(
        F.regexp_replace(F.coalesce("date", F.lit("")), "[^0-9]", ""), 14, "0"
    )
    return records.select(
        F.concat_ws(" ", url_key(F.col("url")), timestamp, fields_json).alias("line")
    )


def build_capture_histories(records: DataFrame, parts: int | None = None) -> DataFrame:
    """Return `warc.read_archives` records with url_key, timestamp, position and capture_number.

    `position` is the zero-based row number across the whole index, ordered by URL key and then
    timestamp. `capture_number` is the zero-based row number within a URL key. Ties are broken by
    the rest of the CDXJ line, and duplicate records are preserved.
    """
    spark = records.sparkSession
    with ScratchDir(spark, "captures") as scratch:
        lines, metrics = scratch.keep_measured(build_cdxj_lines(records))
        parts = parts or max(
            compute_bound_partitions(spark),
            math.ceil(metrics["rows"] / _LINES_PER_PART),
        )
        sorted_df = external_merge_sort(lines, parts, scratch=scratch)
        index_df = ScratchDir(spark, "capture-index").keep(
            sorted_df.selectExpr(
                "part", "number", "split(line, ' ', 3) AS entry"
            ).selectExpr(
                "part",
                "number",
                "entry[0] AS url_key",
                "entry[1] AS timestamp",
                "entry[2] AS json",
            )
        )
    # Compute one row per partition: its global offset and the start of any key carried over into it.
    key_stats_df = index_df.groupBy("part", "url_key").agg(
        F.expr("min(number) AS key_start"), F.expr("count(*) AS captures")
    )
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = key_stats_df.groupBy("part").agg(
        F.expr("sum(captures) AS lines"),
        F.expr("max(struct(url_key, key_start)) AS last"),
    )
    offsets_df = offsets_df.withColumn(
        "shift", F.coalesce(F.sum("lines").over(preceding_parts), F.lit(0))
    )
    carried_key = F.max(
        F.expr("struct(last.url_key, -(shift + last.key_start) AS back)")
    ).over(preceding_parts)
    offsets_df = offsets_df.select("part", "shift", carried_key.alias("carried"))
    local_capture_number = F.col("number") - F.min("number").over(
        Window.partitionBy("part", "url_key")
    )
    carried_capture_number = F.expr(
        "if(url_key = carried.url_key, shift + number + carried.back, NULL)"
    )
    return (
        index_df.join(F.broadcast(offsets_df), "part")
        .select(
            F.from_json("json", _INDEX_FIELDS_SCHEMA).alias("record"),
            "url_key",
            "timestamp",
            F.expr("shift + number AS position"),
            F.coalesce(carried_capture_number, local_capture_number).alias(
                "capture_number"
            ),
        )
        .select("record.*", "url_key", "timestamp", "position", "capture_number")
    )

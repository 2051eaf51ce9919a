"""Repair the structure of chat transcripts using minimum-cost edits.

Conversations are split into parts of bounded length, and most fit in one. For longer ones, each
part first computes the minimum cost between every pair of boundary states. These costs form one
layer of a coarser lattice, which is solved recursively to give each part its start and end state.
Even a skewed conversation with a third of all rows is therefore distributed across the cluster, and
its repair is still optimal. The Python solver receives only roles and faults, never message text.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from swimmable.llm import turn_edits
from swimmable.llm.auction import Arc, AuctionSolver, Lattice, collapse_lattice
from swimmable.llm.columns import map_slices, sanitize_utf8
from swimmable.llm.turn_edits import (
    BLANK,
    DUPLICATE,
    END,
    OTHER,
    START,
    TRUNCATED,
    EditCosts,
)
from swimmable.operators.joins import lookup_join, null_safe_join
from swimmable.operators.skew import find_hot_keys_from_counts
from swimmable.operators.windows import with_running_sums
from swimmable.workspace import materialize

# Maximum number of rows per part, and of collapsed layers solved together.
PART_LENGTH = 32

FAULTS = (BLANK, DUPLICATE, TRUNCATED)
COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = (".", "!", "?")
_TURN_COLUMNS = ("turn", "role", "text")
_LAYER_TYPE = "array<struct<label: int, source: string, target: string, cost: bigint>>"
_MESSAGE_TYPE = pa.struct({"row": pa.int32(), "role": pa.string()})
_EDIT_SCRIPT_TYPE = pa.struct(
    {"audit": pa.string(), "cost": pa.int64(), "messages": pa.list_(_MESSAGE_TYPE)}
)
_REPORTS_PER_BATCH = 1_000


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), *, id_col: str = "conv_id"
) -> DataFrame:
    """Repair (id, ``turn``, ``role``, ``text``) rows and return one row per conversation ``part``.

    Each part has its repaired ``messages`` (turn, role, text), an ``audit`` string of edit initials
    and the ``COUNTS``, which are additive across parts. Inserted messages have empty text and a
    null turn.

    Each row gets the first fault that applies: blank if it contains only whitespace, duplicate if
    the same role and text appeared earlier, or truncated if it lacks sentence-ending punctuation.
    Blank and duplicate rows are always deleted. ``gaps`` counts missing turn numbers, and
    ``illegal`` counts invalid role transitions between adjacent rows.

    Rows are ordered by turn (nulls first), then by role and text. A null text or role is treated as
    empty, and roles are identified by their first letter. Null ids form one conversation. Text is
    never shortened, other columns are ignored, and empty input returns no rows.
    """
    rows = turns.select(
        F.struct(F.col(id_col).alias("id")).alias("key"),
        F.col("turn").cast("bigint"),
        *(sanitize_utf8(name).alias(name) for name in ("role", "text")),
    )
    lengths = materialize(
        rows.groupBy("key").count().where(F.col("count") > PART_LENGTH)
    )
    if lengths.isEmpty():
        parts = _group_short_conversations(rows)
    else:
        short_rows = lookup_join(rows, lengths, ["key"], "anti", n_facts="count")
        parts = _group_short_conversations(short_rows).unionByName(
            _split_long_conversations(rows, lengths, costs)
        )

    problem = F.concat("origin", "goal", "shapes")
    solve = functools.partial(_compute_edit_scripts, costs)
    script = map_slices(
        problem, solve, from_arrow_type(_EDIT_SCRIPT_TYPE).simpleString()
    )
    fault_counts = (
        F.size(F.array_remove(F.transform("rows", _has_fault(f)), False))
        for f in FAULTS
    )
    counts = [
        _sum_over_adjacent_rows(_count_missing_turns),
        *fault_counts,
        _sum_over_adjacent_rows(_illegal_transition_flag),
        F.col("script.cost"),
    ]
    return parts.withColumn("script", script).select(
        F.col("key.id").alias(id_col),
        "part",
        "n_parts",
        F.transform("script.messages", _build_message).alias("messages"),
        "script.audit",
        *(
            count.cast("bigint").alias(name)
            for name, count in zip(COUNTS, counts, strict=True)
        ),
    )


def repaired_turns(parts: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Explode repaired messages into rows of id, ``turn``, ``role``, ``text`` and ``source_turn``.

    Turns are renumbered consecutively from 0, and inserted turns have a null ``source_turn``.
    Conversations with no remaining rows are omitted. For long conversations, offsets come from a
    range-partitioned running sum of part sizes, so their text is never shuffled to a single task.
    """
    parts = materialize(
        parts.select(F.col(id_col).alias("id"), "part", "n_parts", "messages")
    )
    multi_part = parts.where("n_parts > 1")
    hot_keys = find_hot_keys_from_counts(
        multi_part.where("part = 0"), ["id"], "n_parts"
    )
    sizes = multi_part.select("id", "part", F.size("messages").alias("size"))
    end_offsets = with_running_sums(
        sizes, hot_keys, [F.col("part")], {"so_far": F.col("size")}
    )
    start_offsets = end_offsets.selectExpr("id", "part", "so_far - size AS start")
    single_part = parts.where("n_parts = 1").withColumn("start", F.lit(0))
    with_offsets = single_part.unionByName(
        null_safe_join(multi_part, start_offsets, ["id", "part"])
    )
    return with_offsets.select("id", "start", F.posexplode("messages")).select(
        F.col("id").alias(id_col),
        F.expr("start + pos AS turn"),
        "col.role",
        "col.text",
        F.col("col.turn").alias("source_turn"),
    )


def repair_report(parts: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Return the ``COUNTS``, full ``audit`` and ``repaired_sha256`` of each conversation.

    The digest is computed over the ``role:text`` lines. Single-part conversations are hashed
    without a shuffle. The parts of a longer conversation must be hashed in order, so they are
    streamed through a single task, one batch at a time.
    """
    lines = F.transform(
        "messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])
    )
    text = F.array_join(lines, "\n")
    summary_cols = (id_col, *COUNTS, "audit")
    single_part = parts.where("n_parts = 1").select(
        *summary_cols, F.sha2(text, 256).alias("repaired_sha256")
    )
    multi_part = parts.where("n_parts > 1").select(
        *summary_cols, text.alias("text"), "part"
    )
    sorted_parts = (
        multi_part.repartition(id_col).sortWithinPartitions(id_col, "part").drop("part")
    )
    schema = single_part.schema.toNullable()

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        conversations = itertools.groupby(rows, itemgetter(id_col))
        reports = (
            {id_col: conv_id, **_build_report(group)}
            for conv_id, group in conversations
        )
        while report_batch := list(itertools.islice(reports, _REPORTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(report_batch, to_arrow_schema(schema))

    return single_part.union(sorted_parts.mapInArrow(merge_parts, schema))


def _group_short_conversations(rows: DataFrame) -> DataFrame:
    """Group each short conversation into one part, using a single shuffle."""
    numbered = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy(*_TURN_COLUMNS))
    )
    first_position = F.min("place").over(Window.partitionBy("key", "role", "text"))
    parts = _aggregate_parts(
        numbered.withColumns({"first_place": first_position, "n_parts": F.lit(1)})
    )
    return parts.withColumns(
        {
            "origin": F.lit(START),
            "goal": F.lit(END),
            "before": F.when(F.lit(False), F.col("last")),
        }
    )


def _split_long_conversations(
    rows: DataFrame, lengths: DataFrame, costs: EditCosts
) -> DataFrame:
    """Split long conversations into parts, each with its boundary states and preceding row."""
    long_rows = lookup_join(rows, lengths, ["key"], n_facts="count")
    hot_keys = find_hot_keys_from_counts(lengths, ["key"], "count")
    numbered = materialize(
        with_running_sums(
            long_rows, hot_keys, list(map(F.col, _TURN_COLUMNS)), {"place": F.lit(1)}
        )
    )
    numbered = numbered.withColumn("digest", F.sha2("text", 256))
    dedup_keys = ["key", "role", "digest"]
    occurrences = numbered.groupBy(*dedup_keys).agg(
        F.expr("min(place) AS first_place"), F.expr("count(*) n")
    )
    duplicates = materialize(occurrences.where("n > 1"))
    joined = lookup_join(
        numbered, duplicates, dedup_keys, "left", spread_by=["place"], n_facts="n"
    )
    parts = materialize(
        _aggregate_parts(
            joined.withColumn("n_parts", F.ceil(F.col("count") / PART_LENGTH))
        )
    )

    collapse_udf = _make_row_udf(
        lambda *args: collapse_lattice(turn_edits.build_lattice(costs, *args)),
        _LAYER_TYPE,
    )
    layers = parts.withColumn(
        "layer", collapse_udf("shapes", F.expr("part = n_parts - 1"))
    )
    previous_rows = parts.selectExpr("key", "part + 1 AS part", "last AS before")
    return parts.join(_solve_boundary_states(layers), ["key", "part"]).join(
        previous_rows, ["key", "part"], "left"
    )


def _aggregate_parts(numbered: DataFrame) -> DataFrame:
    """Collect each part's ``rows`` with faults, their ``shapes`` and the ``last`` turn and role."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("place") > F.col("first_place"), DUPLICATE)
        .when(~last_char.isin(*_SENTENCE_ENDS), TRUNCATED)
        .otherwise(OTHER)
    )
    rows = F.sort_array(
        F.collect_list(F.struct("place", *_TURN_COLUMNS, fault.alias("fault")))
    )
    part = F.expr(f"(place - 1) div {PART_LENGTH}").alias("part")
    parts = numbered.groupBy("key", part, "n_parts").agg(rows.alias("rows"))
    shapes = F.array_join(F.transform("rows", _shape), "")
    return parts.withColumns(
        {"shapes": shapes, "last": _turn_header(F.element_at("rows", -1))}
    )


def _solve_boundary_states(layers: DataFrame) -> DataFrame:
    """Find each part's ``origin`` and ``goal`` on the minimum-cost path through all layers."""
    sorted_layers = F.sort_array(F.collect_list(F.struct("part", "layer")))["layer"]
    grouped = layers.groupBy(
        "key", F.expr(f"part div {PART_LENGTH}"), F.ceil(F.col("n_parts") / PART_LENGTH)
    )
    lattices = materialize(
        grouped.agg(sorted_layers).toDF("key", "part", "n_parts", "lattice")
    )
    with_states = lattices.where("n_parts = 1").withColumns(
        {"origin": F.lit(START), "goal": F.lit(END)}
    )
    if not (multi_part := lattices.where("n_parts > 1")).isEmpty():
        collapse_udf = _make_row_udf(
            lambda lattice: collapse_lattice(_as_lattice(lattice)), _LAYER_TYPE
        )
        boundary_states = _solve_boundary_states(
            multi_part.withColumn("layer", collapse_udf("lattice"))
        )
        with_states = with_states.unionByName(
            multi_part.join(boundary_states, ["key", "part"])
        )

    def find_path(lattice: list, origin: str, goal: str) -> list[Arc]:
        return AuctionSolver(_as_lattice(lattice), goal).cheapest_path(origin)

    path = _make_row_udf(find_path, _LAYER_TYPE)("lattice", "origin", "goal")
    return with_states.select("key", "part", F.posexplode(path)).selectExpr(
        "key",
        f"part * {PART_LENGTH} + pos AS part",
        "col.source AS origin",
        "col.target AS goal",
    )


def _compute_edit_scripts(costs: EditCosts, problems: pa.Array) -> pa.Array:
    """Return an edit script per origin + goal + shapes string, solving each distinct one once."""
    encoded = problems.dictionary_encode()
    scripts = [
        turn_edits.cheapest_script(
            costs, problem[2:], origin=problem[0], goal=problem[1]
        )
        for problem in encoded.dictionary.to_pylist()
    ]
    return pa.array(scripts, _EDIT_SCRIPT_TYPE).take(encoded.indices)


def _make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    return F.udf(lambda *values: func(*values), return_type, useArrow=True)


def _as_lattice(layers: list) -> Lattice:
    return [[Arc(*arc) for arc in layer] for layer in layers]


def _shape(row: Column) -> Column:
    initial = F.left(row["role"], F.lit(1))
    is_known_role = initial.isin(
        turn_edits.SYSTEM, turn_edits.USER, turn_edits.ASSISTANT
    )
    return F.concat(
        F.when(is_known_role, initial).otherwise(OTHER), F.left(row["fault"], F.lit(1))
    )


def _turn_header(row: Column) -> Column:
    return F.struct(
        row["turn"].alias("turn"), F.left(row["role"], F.lit(1)).alias("initial")
    )


def _has_fault(fault: str) -> Callable[[Column], Column]:
    return lambda row: row["fault"] == fault


def _sum_over_adjacent_rows(count_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum ``count_fn(earlier, later)`` over a part's adjacent rows, ignoring nulls."""
    headers = F.transform("rows", _turn_header)
    counts = F.zip_with(F.concat(F.array("before"), headers), headers, count_fn)
    return F.aggregate(
        F.array_compact(counts), F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )


def _count_missing_turns(earlier: Column, later: Column) -> Column:
    return F.greatest(F.try_subtract(later["turn"], earlier["turn"]) - 1, F.lit(0))


def _illegal_transition_flag(earlier: Column, later: Column) -> Column:
    transition = F.concat(earlier["initial"], later["initial"])
    return (~transition.isin(*turn_edits.LEGAL_TRANSITIONS)).cast("int")


def _build_message(edit: Column) -> Column:
    row = F.get("rows", edit["row"])
    return F.struct(
        row["turn"].alias("turn"),
        F.coalesce(edit["role"], row["role"]).alias("role"),
        F.coalesce(row["text"], F.lit("")).alias("text"),
    )


def _build_report(pieces: Iterable[dict]) -> dict:
    totals = Counter()
    audits = []
    digest = hashlib.sha256()
    separator = b""
    for part in pieces:
        totals.update({name: part[name] for name in COUNTS})
        audits.append(part["audit"])
        if text := part["text"]:
            digest.update(separator + text.encode())
            separator = b"\n"
    return {**totals, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}

"""Quote-based reply threading and chat formatting, using only built-in DataFrame functions.

Quoted text identifies the message being replied to. These links form a reply tree, and a
depth-first traversal places each reply after its parent, so the quotations can be stripped. No
stage collects a long conversation, or all of its replies to one message, in a single task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgelens.llm import quotations
from forgelens.llm.steps import saved_steps
from forgelens.operators.joins import size_aware_join, lookup_join
from forgelens.scratch import Scratch, materialize

# Sentinel parent id for messages that are not replies.
_ROOT = -1

# Message ids that differ only in this many low bits form a block, which bounds the size of a
# window partition.
_BLOCK_BITS = 16


def resolve_replies(messages: DataFrame) -> DataFrame:
    """Resolve the reply order of ``conv_id, turn, role, text`` rows and strip their quotations.

    A quoted passage is linked to the first message in the conversation that contains it unquoted,
    provided that message is earlier. The parent is the message with the most quoted text at the
    outermost quote level that has a link; ties go to the later message. A message with no link
    starts a new thread. Each message is followed by its replies, in turn order.

    Adds ``reply_to`` (the parent's turn), zero-based ``depth`` and ``position``, and the passage
    counts ``n_quoted`` and ``n_linked``.

    Returns one row per input row, including duplicates, with its full unquoted text. Empty input
    gives empty output. Null text is treated as empty, null turns sort last, and rows with a null
    ``conv_id`` form one conversation. Ties on turn are broken by a hash of role and text. Other
    columns are ignored.
    """
    with saved_steps(messages.sparkSession) as scratch:
        parsed = scratch.save(_index_and_parse_messages(messages))
        nodes = parsed.select("conversation", "message").join(
            _find_parents(parsed), "message", "left"
        )
        nodes = scratch.save(
            nodes.fillna({"parent": _ROOT, "n_quoted": 0, "n_linked": 0})
        )
        with_positions = nodes.join(
            traverse_reply_trees(nodes, scratch), "message"
        ).drop("conversation")
        stripped_text = quotations.strip_quotations(F.col("lines")).alias("text")
        unquoted = parsed.select(
            "message", "conversation.conv_id", "turn", "role", stripped_text
        )
        return materialize(
            unquoted.join(with_positions, "message").select(
                *("conv_id", "turn", "role", "text"),
                *("reply_to", "depth", "position", "n_quoted", "n_linked"),
            )
        )


def format_conversations(
    threaded_messages: DataFrame,
    template: str = "<|%s|>\n%s<|end|>\n",
    part_messages: int = 256,
) -> DataFrame:
    """Format the output of ``resolve_replies`` as transcripts: ``conv_id, part, messages, text``.

    The template takes a role ("unknown" if null) and a text. Conversations are split into a new
    ``part`` every ``part_messages`` messages. ``messages`` holds each part's message metadata.
    """
    metadata = F.struct(
        "position", "turn", "role", "reply_to", "depth", "n_quoted", "n_linked"
    )
    formatted_text = F.format_string(
        template, F.coalesce("role", F.lit("unknown")), "text"
    )
    entry = F.struct(metadata.alias("message"), formatted_text.alias("text"))
    part = F.floor(F.col("position") / part_messages).alias("part")
    entries = F.sort_array(F.collect_list(entry)).alias("entries")
    parts = threaded_messages.groupBy("conv_id", part).agg(entries)
    return parts.select(
        "conv_id",
        "part",
        F.col("entries.message").alias("messages"),
        F.array_join("entries.text", "").alias("text"),
    )


def traverse_reply_trees(
    nodes: DataFrame, scratch: Scratch, row_messages: int = 128
) -> DataFrame:
    """Compute the depth-first ``position`` and ``depth`` of each ``message`` in its conversation.

    Conversation sizes are counted first. Those with up to ``row_messages`` messages are traversed
    within a single row, after one shuffle of their message ids. Longer ones use a distributed
    traversal that gives the same result.
    """
    sizes = nodes.groupBy("conversation").agg(F.count("*").alias("messages"))
    long_convs, num_long = scratch.save_and_count(
        sizes.filter(F.col("messages") > row_messages)
    )
    short_positions = _traverse_by_path_sort(
        size_aware_join(nodes, long_convs, num_long, ["conversation"], "left_anti")
    )
    if not num_long:
        return short_positions
    return short_positions.union(
        _traverse_by_pointer_jumping(
            size_aware_join(nodes, long_convs, num_long, ["conversation"]), scratch
        )
    )


def _traverse_by_path_sort(nodes: DataFrame) -> DataFrame:
    """Build each message's path from the root, then sort the paths to get depth-first order."""

    def append_path(acc: Column, node: Column) -> Column:
        parent_path = F.get(
            acc, F.array_position("messages", node["parent"]).cast("int") - 1
        )
        path = F.concat(F.coalesce(parent_path, F.array()), F.array(node["message"]))
        return F.concat(acc, F.array(path))

    sorted_nodes = F.sort_array(F.collect_list(F.struct("message", "parent"))).alias(
        "nodes"
    )
    trees = nodes.groupBy("conversation").agg(sorted_nodes)
    paths = F.aggregate("nodes", F.array().cast("array<array<long>>"), append_path)
    sorted_paths = trees.withColumn("messages", F.col("nodes.message")).select(
        F.posexplode(F.sort_array(paths)).alias("position", "path")
    )
    return sorted_paths.select(
        F.element_at("path", -1).alias("message"),
        F.col("position").cast("long"),
        (F.size("path") - 1).cast("long").alias("depth"),
    )


def _traverse_by_pointer_jumping(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute positions and depths as prefix sums over an Euler tour, using pointer jumping.

    The tour is a linked list in which each step points to its predecessor. Each iteration adds the
    predecessor's partial sums and copies its pointer. A conversation with n ``messages`` takes part
    in O(log n) iterations, regardless of the size of other conversations.
    """
    steps, (max_length,) = scratch.save_and_measure(
        _build_euler_tour(nodes), F.max("length")
    )
    finished, jump_distance = [], 1
    while jump_distance < max_length:
        finished.append(steps.filter(F.col("length") <= jump_distance))
        steps = scratch.save(
            _jump_pointers(steps.filter(F.col("length") > jump_distance))
        )
        jump_distance *= 2
    enter_steps = reduce(DataFrame.union, finished, steps).filter(
        F.col("step") % 2 == 0
    )
    return enter_steps.selectExpr(
        "step DIV 2 AS message", "entered - 1 AS position", "depth - 1 AS depth"
    )


def _index_and_parse_messages(messages: DataFrame) -> DataFrame:
    """Assign increasing ``message`` ids in turn order and parse each text's quote levels.

    ``conversation`` wraps ``conv_id`` in a struct to make it a null-safe join key.
    """
    # Sorting by source partition as well lets many identical rows spread across several tasks.
    with_source = messages.select(
        "conv_id", "turn", "role", "text", F.spark_partition_id().alias("source")
    )
    sort_keys = [
        "conv_id",
        F.asc_nulls_last("turn"),
        F.xxhash64("role", "text"),
        "source",
    ]
    return with_source.orderBy(*sort_keys).select(
        F.struct("conv_id").alias("conversation"),
        F.monotonically_increasing_id().alias("message"),
        "turn",
        "role",
        quotations.parse_quote_levels(F.col("text")).alias("lines"),
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Return the ``parent``, parent's turn and passage counts of each message with quotations."""

    def hash_passages(level: Column) -> DataFrame:
        passage = F.explode(quotations.extract_passages(F.col("lines"), F.col("level")))
        passages = parsed.withColumn("level", level).withColumn("passage", passage)
        return passages.withColumns(
            {"hash": F.xxhash64("passage"), "length": F.length("passage")}
        )

    join_keys = ["conversation", "hash"]
    originals = (
        hash_passages(F.lit(0))
        .groupBy(*join_keys)
        .agg(F.min("message").alias("parent"), F.min("turn").alias("reply_to"))
    )
    quotes = hash_passages(
        F.explode(F.array_remove(F.array_distinct("lines.level"), 0))
    )
    candidates = (
        lookup_join(
            quotes.select(*join_keys, "message", "level", "length"),
            originals,
            join_keys,
            "left",
        )
        .groupBy("message", "level", "parent", "reply_to")
        .agg(F.count("*").alias("passages"), F.sum("length").alias("length"))
    )
    is_link = F.col("parent") < F.col("message")
    ranking_key = F.struct(-F.col("level"), "length", "parent", "reply_to")
    best_parents = candidates.groupBy("message").agg(
        F.max(F.when(is_link, ranking_key)).alias("best"),
        F.sum("passages").alias("n_quoted"),
        F.sum(F.when(is_link, F.col("passages"))).alias("n_linked"),
    )
    return best_parents.select(
        "message", "best.parent", "best.reply_to", "n_quoted", "n_linked"
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build an Euler tour in which step 2m enters message m and step 2m + 1 exits to its parent.

    ``length`` is the number of steps in the conversation, excluding the final exit step.
    """

    def make_step(
        step_id: Column, prev_step_id: Column, entered: int, depth_delta: int
    ) -> Column:
        increments = {"entered": entered, "depth": depth_delta}
        increments = [
            F.lit(value).cast("long").alias(name) for name, value in increments.items()
        ]
        return F.struct(
            step_id.alias("step"), prev_step_id.alias("before"), *increments
        )

    last_replies = (
        nodes.groupBy("parent").agg(F.max("message")).toDF("message", "last_answer")
    )
    tree = _with_previous_sibling(nodes).join(last_replies, "message", "left")

    enter_id = 2 * F.col("message")
    parent_enter_id = F.when(F.col("parent") != _ROOT, 2 * F.col("parent"))
    enter_step = make_step(
        enter_id, F.coalesce(2 * F.col("previous") + 1, parent_enter_id), 1, 1
    )
    exit_step = make_step(
        enter_id + 1, F.coalesce(2 * F.col("last_answer") + 1, enter_id), 0, -1
    )
    return tree.select(
        F.inline(F.array(enter_step, exit_step)),
        (2 * F.col("messages") - 1).alias("length"),
    )


def _with_previous_sibling(nodes: DataFrame) -> DataFrame:
    """Add the ``previous`` sibling from the same block, or else the last one in an earlier block."""
    sibling_keys = ["conversation", "parent"]
    tree = nodes.withColumn("block", F.shiftright("message", _BLOCK_BITS))
    prev_in_block = F.lag("message").over(
        Window.partitionBy(*sibling_keys, "block").orderBy("message")
    )
    prev_block_last = F.lag(F.max("message")).over(
        Window.partitionBy(*sibling_keys).orderBy("block")
    )
    boundaries = tree.groupBy(*sibling_keys, "block").agg(
        prev_block_last.alias("outside")
    )
    with_boundaries = tree.withColumn("inside", prev_in_block).join(
        boundaries.filter(F.isnotnull("outside")), [*sibling_keys, "block"], "left"
    )
    return with_boundaries.select(
        *nodes.columns, F.coalesce("inside", "outside").alias("previous")
    )


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Double the range each step's sums cover. Pointers are unique, so the join has no skew."""
    predecessors = steps.drop("length").toDF(
        "before", "further", "entered_earlier", "depth_earlier"
    )
    advanced = steps.join(predecessors, "before").select(
        "step",
        F.col("further").alias("before"),
        (F.col("entered") + F.col("entered_earlier")).alias("entered"),
        (F.col("depth") + F.col("depth_earlier")).alias("depth"),
        "length",
    )
    return advanced.unionByName(steps.filter(F.isnull("before")))

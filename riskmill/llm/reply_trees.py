"""Convert reply trees into training conversations using only built-in Spark functions.

Pointer jumping doubles each message's ancestor distance with every self-join, so a thread of depth d takes
log d passes. The joins carry ids and scores, not texts or arrays. Once every leaf has its path score, the
branches are ranked, and the same jumps are applied longest first to enumerate the selected branches' messages.

Up to that point, each text is represented by a hash. Texts are then attached to their paths in one shuffle by
conversation. Only very large trees need two shuffles, which spreads their branch formatting across many tasks.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.graph.links import hubs
from riskmill.llm.chat_template import TURN_END, escape, turn_header
from riskmill.llm.documents import text_or_empty
from riskmill.operators.skew import HotKeys, skew_join
from riskmill.sinks.scratch import MaterializedTable, ScratchSpace

# The (node, above) rows for messages with an ancestor at a given distance, and the hot keys among those ancestors.
AncestorJump = tuple[DataFrame, HotKeys]


def format_reply_trees(
    messages: DataFrame,
    max_branches: int | None = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the top-ranked root-to-leaf paths of each conversation, or all paths if ``max_branches`` is None.

    Messages have ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other columns are
    ignored. Paths are ranked by mean score, then length (both descending), then leaf id. The result has
    ``conv_id``, the rank as ``branch``, ``leaf_id``, ``score``, ``n_turns``, the formatted ``text``, and
    ``loss_spans``: the (start, end) code point offsets of each message text whose role is in ``trained_roles``.

    A null role or text is treated as empty, a null score as 0, and a null conversation or message id as a regular
    id. A message whose parent is null or missing is a root. Rows are deduplicated by id, keeping the one with
    the highest score, then the smallest parent, role and text. Messages in or descended from a cycle have no
    root and are excluded. Empty input produces no rows.
    """
    scratch = ScratchSpace(messages.sparkSession, "reply-trees")
    versions = messages.select(
        "conv_id", "message_id", "parent_id", "score", *_role_and_text()
    )
    negated_score = (-F.coalesce(F.col("score").cast("double"), F.lit(0.0))).alias(
        "demerit"
    )
    best_version = F.min(
        F.struct(negated_score, "parent_id", "role", "text", "content")
    ).alias("first")
    deduped = (
        _replace_text_with_hash(versions, ["conv_id", "message_id"], scratch)
        .groupBy("conv_id", "message_id")
        .agg(best_version)
    )
    replies = deduped.selectExpr(
        "conv_id",
        "message_id",
        "first.parent_id",
        "-first.demerit AS score",
        "first.content",
    )
    return _format_paths(
        _select_best_paths(replies, max_branches, scratch), messages, trained_roles
    )


def format_turns(
    turns: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format linear conversations (``conv_id``, ``turn``, ``role``, ``text``) like ``format_reply_trees``.

    Each row replies to the previous one; duplicates are kept. Role and text break ties, and null turns sort last.
    """
    scratch = ScratchSpace(turns.sparkSession, "reply-trees")
    hashed = _replace_text_with_hash(
        turns.select("conv_id", "turn", "role", "text"),
        ["conv_id", "turn", "role"],
        scratch,
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        *[F.asc_nulls_last(name) for name in ("turn", "role", "text")]
    )
    numbered = hashed.withColumn("message_id", F.row_number().over(turn_window))
    replies = numbered.withColumns(
        {"parent_id": F.expr("nullif(message_id - 1, 0)"), "score": F.lit(0.0)}
    )
    return _format_paths(_select_best_paths(replies, 1, scratch), turns, trained_roles)


def _role_and_text() -> list[Column]:
    return [F.coalesce("role", F.lit("")).alias("role"), text_or_empty().alias("text")]


def _content_hash() -> Column:
    """Hash the role and text to identify message content within a conversation."""
    return F.xxhash64(*_role_and_text())


def _replace_text_with_hash(
    df: DataFrame, key_columns: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Add a ``content`` hash, and null out the text unless it is needed to break a tie on ``key_columns``."""
    hashed = df.withColumns(
        {"place": F.xxhash64(*key_columns), "content": _content_hash()}
    )
    ties = scratch.save(
        hashed.groupBy("place")
        .agg(F.expr("min(content) != max(content) AS tied"))
        .filter("tied")
    )
    flagged = (
        skew_join(hashed, ties.rows, ["place"], "left")
        if ties.count
        else hashed.withColumn("tied", F.lit(False))
    )
    return flagged.withColumn("text", F.when(F.col("tied"), F.col("text"))).drop(
        "place", "tied"
    )


def _select_best_paths(
    replies: DataFrame, max_branches: int | None, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per message in each selected path, with its ``content`` hash and ``height`` above the leaf."""
    parent_key = F.when(
        F.col("parent_id").isNotNull(), _null_safe_node_key("parent_id")
    ).alias("above")
    nodes = replies.select(
        _null_safe_node_key("message_id").alias("node"), parent_key, "score", "content"
    )
    edges = scratch.save(nodes, climbing=F.count("above"))
    paths, jumps = _compute_path_scores(edges, scratch)
    leaves = (
        paths.join(
            jumps[0][0].select("above").distinct().toDF("node"), "node", "left_anti"
        )
        if jumps
        else paths
    )
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        F.desc("score"), F.desc("length"), "node.id"
    )
    ranked = leaves.withColumn("score", F.expr("total / length")).withColumn(
        "branch", F.row_number().over(rank_window)
    )
    selected = (
        ranked
        if max_branches is None
        else ranked.filter(F.col("branch") <= max_branches)
    )

    path_nodes, hot_keys = _expand_leaf_paths(
        selected.selectExpr("node", "node.id AS leaf_id", "branch", "score"), jumps
    )
    with_content = skew_join(
        path_nodes, edges.rows.select("node", "content"), ["node"], busy=hot_keys
    )
    materialized = scratch.save(
        with_content.select(
            "node.conv_id", "branch", "leaf_id", "score", "height", "content"
        )
    )
    scratch.keep_only(materialized)
    return materialized.rows


def _null_safe_node_key(id_column: str) -> Column:
    """Build a null-safe join key. Struct equality treats null fields as equal."""
    return F.struct("conv_id", F.col(id_column).alias("id"))


def _compute_path_scores(
    edges: MaterializedTable, scratch: ScratchSpace
) -> tuple[DataFrame, list[AncestorJump]]:
    """Return the ``total`` score and ``length`` of each root-to-``node`` path, and the jumps of 1, 2, 4 ... levels."""
    state = edges.rows.selectExpr("node", "above", "score AS total", "1L AS length")
    num_pending = edges.totals["climbing"]
    resolved = [state.filter("above IS NULL")]
    jumps = []
    while num_pending:
        pending = state.filter("above IS NOT NULL")
        hot_keys = hubs(pending, "above", num_pending)
        jumps.append((pending.select("node", "above"), hot_keys))
        ancestors = reduce(DataFrame.union, resolved, pending).toDF(
            "above", "further", "more_total", "more_length"
        )
        next_state = skew_join(
            pending, ancestors, ["above"], "left", hot_keys
        ).selectExpr(
            "node",
            "further AS above",
            "total + coalesce(more_total, 0) AS total",
            "length + coalesce(more_length, 0) AS length",
        )
        materialized = scratch.save(next_state, climbing=F.count("above"))
        state = materialized.rows
        num_pending = materialized.totals["climbing"]
        resolved.append(state.filter("above IS NULL"))
        # In a tree, at least one message reaches its root in every pass. If none did, only cycles remain.
        if num_pending == materialized.count:
            break
    return reduce(DataFrame.union, resolved), jumps


def _expand_leaf_paths(
    leaves: DataFrame, jumps: Sequence[AncestorJump]
) -> tuple[DataFrame, HotKeys]:
    """Return every ``node`` on each leaf's path with its ``height`` above the leaf, and the hot keys among them."""
    path_nodes = leaves.withColumn("height", F.lit(0).cast("long"))
    hot_keys = HotKeys()
    for level, (ancestors, ancestor_hot_keys) in reversed(list(enumerate(jumps))):
        stack_expr = (
            f"stack(2, node, height, above, height + {2**level}) AS (node, height)"
        )
        joined = skew_join(path_nodes, ancestors, ["node"], "left", hot_keys)
        path_nodes = joined.selectExpr("leaf_id", "branch", "score", stack_expr).filter(
            "node IS NOT NULL"
        )
        hot_keys = HotKeys(ancestor_hot_keys.lanes | hot_keys.lanes)
    return path_nodes, hot_keys


def _format_paths(
    path_nodes: DataFrame, messages: DataFrame, trained_roles: Sequence[str]
) -> DataFrame:
    texts = messages.select(
        "conv_id", _content_hash().alias("content"), *_role_and_text()
    )
    texts_and_nodes = texts.unionByName(path_nodes, allowMissingColumns=True)
    large_trees = HotKeys.find(texts_and_nodes, ["conv_id"])
    is_large = large_trees.contain(["conv_id"])
    formatted = _render_conversations(
        _attach_texts_by_sort(texts_and_nodes.filter(~is_large)), trained_roles
    )
    if not large_trees:
        return formatted
    return formatted.union(
        _render_conversations(
            _attach_texts_by_join(path_nodes.filter(is_large), texts.filter(is_large)),
            trained_roles,
        )
    )


def _attach_texts_by_sort(texts_and_nodes: DataFrame) -> DataFrame:
    """Forward-fill each role and text onto its path nodes. Unlike a join, this keeps a conversation in one task."""
    content_window = Window.partitionBy("conv_id", "content").orderBy(
        F.asc_nulls_first("branch")
    )
    running_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_columns = {
        name: F.first(name).over(running_window) for name in ("role", "text")
    }
    return (
        texts_and_nodes.repartition("conv_id")
        .withColumns(filled_columns)
        .filter("branch IS NOT NULL")
    )


def _attach_texts_by_join(path_nodes: DataFrame, texts: DataFrame) -> DataFrame:
    join_key = F.struct("conv_id", "content")
    distinct_texts = texts.select(join_key.alias("key"), "role", "text").dropDuplicates(
        ["key"]
    )
    return skew_join(path_nodes.withColumn("key", join_key), distinct_texts, ["key"])


def _render_conversations(turns: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    escaped = turns.withColumn("text", escape(F.col("text")))
    rendered = escaped.withColumn(
        "turn", F.concat(turn_header(F.col("role")), "text", F.lit(TURN_END))
    )
    running_window = Window.partitionBy("conv_id", "branch").orderBy(F.desc("height"))
    with_offsets = rendered.withColumn(
        "end",
        (F.sum(F.length("turn")).over(running_window) - len(TURN_END)).cast("int"),
    )
    span = F.struct((F.col("end") - F.length("text")).alias("start"), "end")
    return with_offsets.groupBy("conv_id", "branch").agg(
        F.first("leaf_id").alias("leaf_id"),
        F.first("score").alias("score"),
        F.count("*").alias("n_turns"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "turn")))["turn"], ""
        ).alias("text"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*trained_roles), span))
        ).alias("loss_spans"),
    )

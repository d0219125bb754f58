"""Cluster documents with similar word shingle sets using an exact Jaccard self-join on signature trees.

1. Filter out texts with too many unique shingles to meet the similarity threshold with any other text.
2. Assign the remaining sets to trees, so that a cluster of near duplicates shares one. Similar sets must
   share one of their rarest shingles, so only trees that share one are compared (prefix filtering).
3. Traverse pairs of trees top-down, pruning a node pair as soon as the overlap bound from its bitmaps is
   too small for its set sizes. The upper levels run as joins; each pair of bounded-size tiles is then
   processed within a single task (:mod:`catalogflow.llm.signature_trees`).

Connectivity is exact, but redundant edges are skipped. Exact duplicates share one set. In a multi-tile
tree, the sets that match its most representative set form a core whose members are never compared
with each other. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    arrow_udf,
    bit_count,
    bit_or,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from catalogflow.functions.hashing import fingerprint
from catalogflow.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    is_run_start,
    hash_shingles,
    split_text_batches,
)
from catalogflow.llm.columns import (
    document_key,
    filter_by_keys,
    null_to_empty,
    temp_column_name,
    exclude_by_keys,
)
from catalogflow.llm.signature_trees import (
    FOLDED_WORDS,
    can_meet_threshold,
    folded_bitmaps,
    find_spanning_edges,
)
from catalogflow.operators.components import connected_components
from catalogflow.operators.joins import join_groups, with_group_aggregates
from catalogflow.operators.ordering import assign_dense_keys, with_running_totals
from catalogflow.session import task_count
from catalogflow.storage.scratch import pin, scratch_scope

# A tile is full once it reaches this many shingles or this many sets.
TILE_SHINGLES, TILE_SETS = 2**17, 128

# A node above the tiles has 2 ** _LEVEL_BITS children.
_LEVEL_BITS = 4


def find_similarity_components(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in the document's connected component.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    n-grams of ``shingle_words`` words, or all its words as one shingle if it has fewer. Two documents are
    connected if their Jaccard similarity is at least ``min_percent`` percent (inclusive).

    Null texts and texts without words have an empty set and match nothing. Long texts are processed in full.
    Every input row produces one output row, including duplicates. Rows with a null id match normally but do not
    supply a component's id, and rows that share an id are distinguished by text. Other columns are ignored,
    and empty input produces an empty result.
    """
    return _compute_components(docs, shingle_words, min_percent).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each component from :func:`find_similarity_components`.

    All columns are preserved. Documents without words are singleton components and are retained.
    Rows with the same id and text are deduplicated.
    """
    key_counts = (
        _compute_components(docs, shingle_words, min_percent)
        .groupBy("doc_key", "is_first")
        .count()
    )
    is_first = col("is_first")
    has_duplicates = col("count") > 1
    key_col = temp_column_name()
    unique_docs = exclude_by_keys(
        docs,
        document_key(docs),
        key_counts.filter(~is_first | has_duplicates).select("doc_key"),
    )
    duplicate_keys = key_counts.filter(is_first & has_duplicates).select("doc_key")
    if duplicate_keys.isEmpty():
        return unique_docs
    deduplicated = filter_by_keys(
        docs.withColumn(key_col, document_key(docs)), col(key_col), duplicate_keys
    ).dropDuplicates([key_col])
    return unique_docs.union(deduplicated.drop(key_col))


def _compute_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word at least, and the similarity must be from 1 to 100 percent"
        )
    keys = document_key(docs).alias("doc_key"), fingerprint(docs["text"]).alias(
        "text_key"
    )
    texts = docs.select("doc_id", *keys, null_to_empty("text").alias("text"))
    with scratch_scope(docs.sparkSession) as persist_result:
        sketches = pin(
            _shingle_texts(texts, width, share=min(1.6 * (100 - percent) / 100, 1))
        )
        first_doc = F.min(
            struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key")
        ).alias("first")
        distinct_texts = pin(
            sketches.groupBy("text_key", "size").agg(
                first_doc, F.count("*").alias("copies")
            )
        )

        candidates = filter_by_keys(
            texts,
            texts["doc_key"],
            _filter_link_candidates(sketches, distinct_texts, percent).select(
                "first.doc_key"
            ),
        )
        sets = _shingle_texts(
            candidates.select("text_key", "text").distinct(), width, share=1
        )
        sets = pin(sets.withColumn("set_id", monotonically_increasing_id()))
        labels = connected_components(
            _find_similarity_edges(sets.drop("text_key"), percent)
        ).toDF("set_id", "component")

        labeled = pin(
            labels.join(sets, "set_id")
            .join(distinct_texts, "text_key")
            .select("text_key", "component", "first")
        )
        labeled = with_group_aggregates(
            labeled, "component", F.min("first").alias("least")
        ).select("text_key", "least")
        canonical_docs = distinct_texts.join(labeled, "text_key", "left")
        canonical_docs = pin(
            canonical_docs.select(
                "text_key", "copies", coalesce("least", "first").alias("first")
            )
        )
        is_empty = col("size") == 0
        return persist_result(
            join_groups(sketches, canonical_docs, "text_key", "copies").select(
                "doc_id",
                "doc_key",
                col("size").alias("n_shingles"),
                when(is_empty, col("doc_id"))
                .otherwise(col("first.doc_id"))
                .alias("component_id"),
                (is_empty | (col("doc_key") == col("first.doc_key"))).alias("is_first"),
            )
        )


def _shingle_texts(texts: DataFrame, width: int, share: float) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size`` and the ``tokens`` in the lowest ``share`` of the hash range."""
    max_hash = min(int(share * 2**64), 2**64 - 1)

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            hashes, offsets = hash_shingles(batch["text"], width)
            for doc_hashes in np.split(hashes, offsets[1:-1]):
                doc_hashes.sort()
            is_distinct = is_run_start(hashes)
            is_distinct[offsets[offsets < len(hashes)]] = True
            is_sampled = is_distinct & (hashes <= max_hash)
            sizes = pa.array(np.diff(lengths_to_offsets(is_distinct)[offsets]))
            tokens = RaggedArray(
                hashes[is_sampled].view(np.int64),
                lengths_to_offsets(is_sampled)[offsets],
            ).to_arrow()
            yield batch.drop_columns("text").append_column("size", sizes).append_column(
                "tokens", tokens
            )

    return texts.mapInArrow(
        shingle_batches,
        f"{texts.drop('text').schema.toDDL()}, size long, tokens array<long>",
    )


def _filter_link_candidates(
    sketches: DataFrame, distinct_texts: DataFrame, percent: int
) -> DataFrame:
    """Return the texts that could still meet the threshold after excluding shingles known to be unique to them.

    A sample of the hash range, counted across all documents, is enough to rule out most texts.
    """
    text_hash = col("text_key.high").alias("owner")
    by_token = sketches.select(text_hash, explode("tokens").alias("token")).groupBy(
        "token"
    )
    unique_tokens = by_token.agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    ).filter("owner = last")
    unique_counts = distinct_texts.select("*", text_hash).join(
        unique_tokens.groupBy("owner").count(), "owner", "left"
    )
    can_match = 100 * (col("size") - zeroifnull("count")) >= percent * col("size")
    has_hash_collision = F.count("*").over(Window.partitionBy("owner")) > 1
    return unique_counts.withColumn("may_link", can_match | has_hash_collision).filter(
        "may_link AND size > 0"
    )


def _find_similarity_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``set_id`` edges that yield the same connected components as the full similarity graph."""
    prefixes = pin(_compute_prefixes(sets, percent))
    members = pin(_with_cores(pin(_assign_trees(prefixes)), sets, percent))
    order = [desc("in_core"), desc(col("overlap") / col("size")), "set_id"]
    tile = floor((col("running_weight") - col("weight")) / TILE_SHINGLES)
    members = with_running_totals(members, ["weight"], order, by=["tree"]).withColumn(
        "tile", tile
    )
    members = pin(members.join(_compute_signatures(sets), "set_id"))

    root_pairs = _find_root_pairs(
        prefixes.join(members.select("set_id", "tree"), "set_id"), percent
    )
    # Assign tile pairs round-robin by descending load; hash partitioning could put the few heavy pairs in one task.
    pairs = assign_dense_keys(
        pin(_descended(root_pairs, members, percent)),
        "pair",
        [desc("load"), "ours", "theirs"],
    )
    num_tasks = task_count(sets.sparkSession)
    side = posexplode(array_distinct(array("ours", "theirs")))
    pair_tiles = pin(
        pairs.select(
            "pair",
            (col("pair") % num_tasks).cast("int").alias("task"),
            side.alias("side", "at"),
        )
    )
    assignments = (
        members.select("set_id", _node_address("tree", col("tile")).alias("at"))
        .join(pair_tiles, "at")
        .drop("at")
    )
    partitioned_sets = assignments.join(sets, "set_id").repartitionById(
        num_tasks, "task"
    )

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        return find_spanning_edges(tile_pair, percent)

    edges = partitioned_sets.groupBy("task", "pair").applyInArrow(
        compare_tiles, "node long, other long"
    )
    return edges.union(members.filter("in_core").select("set_id", "centre"))


def _compute_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one it shares with a similar set.

    ``overlap`` bounds the intersection size in that case: it counts the shingles from this one on, rarest first.
    ``popularity`` is the number of prefixes that contain the shingle.
    """
    tokens = pin(sets.select("set_id", "size", explode("tokens").alias("token")))
    shared = with_group_aggregates(
        tokens, "token", F.count("*").alias("holders"), having=col("holders") > 1
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("holders"), desc("token")
    )
    overlap, size = col("overlap"), col("size")
    ranked = shared.withColumn(
        "overlap", row_number().over(frequency_window).cast("long")
    )
    prefixes = pin(ranked.filter(100 * overlap >= percent * size))

    # The smaller set of a pair needs at least the overlap required between two sets of its own size.
    in_short_prefix = bool_or((100 + percent) * overlap >= 2 * percent * size)
    aggregates = F.count("*").alias("popularity"), in_short_prefix.alias("leads")
    return with_group_aggregates(
        prefixes, "token", *aggregates, having=col("leads") & (col("popularity") > 1)
    )


def _assign_trees(prefixes: DataFrame) -> DataFrame:
    """Assign each set a ``weight`` and the ``tree`` of its top token, i.e. its most frequent prefix shingle.

    If the sets with a given prefix shingle exceed one tile in total weight, that shingle's tree is identified by
    the most frequent of their top tokens. This keeps a large cluster together even when some of its members
    lack its most frequent shingle.
    """
    weight = greatest("size", lit(TILE_SHINGLES // TILE_SETS))
    top_token = F.min(struct((-col("popularity")).alias("rank"), "token")).alias(
        "favourite"
    )
    aggregates = (
        top_token,
        F.max("overlap").alias("overlap"),
        F.min("holders").alias("rarest"),
    )
    members = pin(prefixes.groupBy("set_id", "size").agg(*aggregates))

    tree = (
        when(F.sum(weight) > TILE_SHINGLES, F.min("favourite")["token"])
        .otherwise(col("token"))
        .alias("tree")
    )
    token_trees = (
        prefixes.join(members.select("set_id", "favourite"), "set_id")
        .groupBy("token", "popularity")
        .agg(tree)
    )
    members = members.withColumns(
        {"token": col("favourite.token"), "weight": weight}
    ).drop("favourite")
    return join_groups(members, pin(token_trees), "token", "popularity").drop("token")


def _with_cores(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add each tree's most representative set as ``centre``. In multi-tile trees, flag its matches as ``in_core``."""
    centre = max_by(
        "set_id", struct(col("overlap") / col("size"), "rarest", "set_id")
    ).alias("centre")
    members = with_group_aggregates(
        members, "tree", centre, ceil(F.sum("weight") / TILE_SHINGLES).alias("tiles")
    )

    # Salt the join: replicate a large tree's centre once per tile and distribute its sets across the replicas.
    large_tree_sets = pin(
        members.filter(col("tiles") > 1).join(sets.drop("size"), "set_id")
    )
    salts = explode(sequence(lit(0), col("tiles") - 1)).alias("salt")
    centres = large_tree_sets.filter("set_id = centre").select(
        "tree", col("tokens").alias("central"), salts
    )
    salted = large_tree_sets.withColumn("salt", pmod(xxhash64("set_id"), "tiles"))
    joined = salted.join(centres.hint("merge"), ["tree", "salt"])
    intersection_size = F.size(array_intersect("tokens", "central")).cast("long")
    core = joined.filter(
        (100 + percent) * intersection_size
        >= percent * (col("size") + F.size("central"))
    )
    return members.join(
        core.select("set_id", lit(True).alias("in_core")), "set_id", "left"
    ).fillna(False)


def _node_address(tree_col: str, number: Column) -> Column:
    return struct(col(tree_col).alias("tree"), number.cast("long").alias("number"))


def _bit_count(bitmap: Column | str) -> Column:
    return aggregate(bitmap, lit(0), lambda count, word: count + bit_count(word))


def _compute_signatures(sets: DataFrame) -> DataFrame:
    """Compute each set's folded ``bitmap`` and the number of tokens lost to bit collisions (``hidden``)."""
    folded = sets.withColumn(
        "bitmap", arrow_udf(folded_bitmaps, "array<long>")("tokens")
    )
    return folded.select(
        "set_id", "bitmap", (col("size") - _bit_count("bitmap")).alias("hidden")
    )


def _node_summary(*extra_aggregates: Column) -> Column:
    """Build an aggregate struct of summary statistics for the sets under a node."""
    size_bounds = F.min("size").alias("smallest"), F.max("size").alias("largest")
    return struct(*size_bounds, F.max("overlap").alias("overlap"), *extra_aggregates)


def _can_nodes_match(
    left: Column, right: Column, percent: int, *extra_bounds: Column
) -> Column:
    size_bounds = [(node["smallest"], node["largest"]) for node in (left, right)]
    return can_meet_threshold(
        least(left["overlap"], right["overlap"], *extra_bounds), *size_bounds, percent
    )


def _find_root_pairs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return candidate tree pairs, including self-pairs. Each tree joins as one row per token, regardless of size."""
    roots = prefixes.groupBy("token", _node_address("tree", lit(0))).agg(
        _node_summary()
    )
    pairs = roots.toDF("token", "ours", "our_sets").join(
        roots.toDF("token", "theirs", "their_sets"), "token"
    )
    is_candidate = (col("ours") <= col("theirs")) & _can_nodes_match(
        col("our_sets"), col("their_sets"), percent
    )
    return pairs.filter(is_candidate).select("ours", "theirs").distinct()


def _descended(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Traverse root pairs down to the tile pairs that may contain an edge between sets not yet connected."""
    summary = _node_summary(
        array(*(bit_or(col("bitmap")[word]) for word in range(FOLDED_WORDS))).alias(
            "bitmap"
        ),
        F.max("hidden").alias("hidden"),
        bool_and("in_core").alias("in_core"),
        F.sum("size").alias("load"),
    )
    left = col("our_sets")
    right = col("their_sets")
    common_bits = _bit_count(
        zip_with(left["bitmap"], right["bitmap"], lambda x, y: x.bitwiseAND(y))
    )
    in_same_core = (
        (col("ours.tree") == col("theirs.tree")) & left["in_core"] & right["in_core"]
    )
    is_candidate = ~in_same_core & _can_nodes_match(
        left, right, percent, common_bits + least(left["hidden"], right["hidden"])
    )

    last_tile = members.agg(F.max("tile")).first()[0] or 1
    for shift in reversed(range(0, last_tile.bit_length(), _LEVEL_BITS)):
        parent, child = (
            _node_address("tree", shiftright("tile", bits))
            for bits in (shift + _LEVEL_BITS, shift)
        )
        nodes = members.groupBy(parent, child).agg(summary)
        pairs = (
            pairs.join(nodes.toDF("ours", "our_child", "our_sets"), "ours")
            .join(nodes.toDF("theirs", "their_child", "their_sets"), "theirs")
            .filter((col("our_child") <= col("their_child")) & is_candidate)
            .select("our_child", "their_child", left["load"] + right["load"])
            .toDF("ours", "theirs", "load")
        )
    return pairs

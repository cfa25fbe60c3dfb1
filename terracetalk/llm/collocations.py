"""Collocation extraction using a weighted de Bruijn graph.

Only the longest n-grams are counted directly, as edges between overlapping (n-1)-gram nodes. A
node's count is the sum of its outgoing edge counts plus the number of times it ends a text segment,
and the same recurrence gives the counts for each shorter length. A node is unary if one incoming
edge and one outgoing edge each account for all of its occurrences. Unary nodes are compacted into
paths. A path is itself a phrase, of any length, and all its edges and inner nodes share its count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracetalk.llm.batches import sanitize_text
from terracetalk.llm.language import UNDETERMINED
from terracetalk.llm.phrase_edges import count_frequent_phrases
from terracetalk.operators.joins import skew_aware_join
from terracetalk.operators.ordering import top_n_per_group
from terracetalk.storage.scratch import IterationCheckpoint, store

FULL_SCORE = 1_000_000
# Longer paths are split across multiple rows that overlap by one node.
EDGES_PER_ROW = 1024
RANKING_GROUPS = 1024


@dataclass(frozen=True)
class PhraseGraph:
    """Compacted de Bruijn graph of the frequent phrases in each ``lang``.

    ``paths`` holds each unary path's ``phrase`` and ``count``; every frequent edge belongs to
    exactly one path. ``shorter`` holds the same for phrases of fewer than ``longest`` ``words``,
    with ``is_inner`` flagging inner path nodes. ``totals`` holds ``total_words`` per language.
    """

    longest: int
    paths: DataFrame
    shorter: DataFrame
    totals: DataFrame


def build_phrase_graph(
    documents: DataFrame, max_words: int = 3, min_count: int = 10
) -> PhraseGraph:
    """Build a graph of exact per-``lang`` counts for n-grams of up to ``max_words`` in ``text``.

    ASCII letters are lowercased. Text is split into segments on line breaks and ``.,;:!?``, and
    into words on spaces and tabs. Phrases never span segments, but occurrences may overlap. Null
    text is treated as empty and a null language as ``und``. Duplicate rows are counted each time,
    other columns are ignored, and long texts are not truncated.
    """
    if max_words < 2:
        raise ValueError("an edge needs at least two words")
    lang = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    )
    texts = documents.select(lang.alias("lang"), sanitize_text().alias("text"))
    counts = store(count_frequent_phrases(texts, max_words, min_count))
    totals = (
        counts.filter("words = 1")
        .groupBy("lang")
        .agg(F.sum("count").alias("total_words"))
    )
    frequent = counts.filter(F.col("count") >= min_count)
    edges = frequent.filter(F.col("words") == max_words).drop("words")
    unary_nodes = store(
        _find_unary_nodes(
            edges, frequent.filter(F.col("words") == max_words - 1), max_words
        )
    )
    inner_nodes = unary_nodes.select(
        "lang", F.col("node").alias("phrase"), F.lit(True).alias("is_inner")
    )
    shorter = frequent.filter(F.col("words") < max_words).join(
        inner_nodes, ["lang", "phrase"], "left"
    )
    shorter = store(shorter.fillna({"is_inner": False}))
    return PhraseGraph(
        max_words, store(_compact_paths(edges, unary_nodes)), shorter, totals
    )


def score_collocations(graph: PhraseGraph, nested_percent: int = 50) -> DataFrame:
    """Score each frequent phrase of two or more words by its lowest-scoring split.

    A split yields two parts with frequencies ``left_count`` and ``right_count``. Its score is
    ``count**2 / (left_count * right_count)``, in integer millionths. Ties go to the earliest split.
    A phrase is excluded if a longer frequent phrase accounts for at least ``nested_percent`` of its
    occurrences, so inner path nodes are always excluded.
    """
    if not 0 <= nested_percent <= 100:
        raise ValueError(f"{nested_percent} is not a percentage")
    words = F.split("phrase", " ")
    max_words = graph.longest
    starts = F.sequence(F.lit(1), F.size("path") - max_words + 1)
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice("path", start, max_words), " ")
    )
    edges = graph.paths.withColumn("path", words).select(
        "lang",
        F.explode(ngrams).alias("phrase"),
        F.lit(max_words).alias("words"),
        "count",
    )
    non_inner_phrases = graph.shorter.filter(~F.col("is_inner")).drop("is_inner")
    non_nested_phrases = (
        non_inner_phrases.filter("words > 1")
        .join(_max_extension_counts(graph), ["lang", "phrase"], "left")
        .filter(
            100 * F.coalesce("extended", F.lit(-1)) < nested_percent * F.col("count")
        )
    )
    scored = _min_score_splits(
        edges.unionByName(non_nested_phrases.drop("extended")), non_inner_phrases
    )
    return skew_aware_join(scored, graph.totals, "lang")


def top_collocations(scored: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` phrases per language, with ``rank`` by score, count, byte order."""
    order = [F.desc("score"), F.desc("count"), "phrase"]
    # Rank within hash buckets first so that no single task sorts all phrases of a language.
    bucketed = scored.withColumn("group", F.pmod(F.hash("phrase"), RANKING_GROUPS))
    top_per_bucket = top_n_per_group(bucketed, ["lang", "group"], order, count).select(
        *scored.columns
    )
    return top_n_per_group(top_per_bucket, ["lang"], order, count).withColumnRenamed(
        "position", "rank"
    )


def _take_words(words: Column | int) -> Column:
    """Return the first ``words`` words of ``phrase``, or the last ones if ``words`` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.lit(words))


def _find_unary_nodes(edges: DataFrame, nodes: DataFrame, max_words: int) -> DataFrame:
    """Find each ``node`` that is always entered via edge ``head`` and left via edge ``phrase``."""
    join_keys = ["lang", "node", "count"]
    incoming = edges.withColumn("node", _take_words(1 - max_words)).withColumnRenamed(
        "phrase", "head"
    )
    sole_incoming = incoming.join(
        nodes.withColumnRenamed("phrase", "node"), join_keys, "left_semi"
    )
    return (
        edges.withColumn("node", _take_words(max_words - 1))
        .join(sole_incoming, join_keys)
        .drop("count")
    )


def _compute_path_positions(unary_nodes: DataFrame) -> DataFrame:
    """Use pointer jumping to find the path ``head`` and ``position`` of each non-initial edge.

    ``head`` is the path's first edge. There are no cycles, since the last occurrence of a phrase
    in a text segment cannot lead back to that phrase.
    """
    checkpoint = IterationCheckpoint(unary_nodes.sparkSession)
    positions = unary_nodes.select(
        "lang",
        "phrase",
        "head",
        F.lit(1).alias("position"),
        F.lit(False).alias("settled"),
    )
    while not (unresolved := positions.filter(~F.col("settled"))).isEmpty():
        ancestors = positions.toDF(
            "lang", "head", "its_head", "its_position", "its_settled"
        )
        updated = unresolved.join(ancestors, ["lang", "head"], "left").select(
            "lang",
            "phrase",
            F.coalesce("its_head", "head"),
            F.col("position") + F.zeroifnull("its_position"),
            F.coalesce("its_settled", F.lit(True)),
        )
        positions = checkpoint.replace(positions.filter("settled").union(updated))
    return positions


def _compact_paths(edges: DataFrame, unary_nodes: DataFrame) -> DataFrame:
    path_edges = edges.join(
        _compute_path_positions(unary_nodes), ["lang", "phrase"], "left"
    )
    position = F.zeroifnull("position")
    fragment = F.when(position % EDGES_PER_ROW == 0, F.col("phrase")).otherwise(
        _take_words(-1)
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct(position, fragment.alias("words")))
    )
    row_keys = F.coalesce("head", "phrase"), F.floor(position / EDGES_PER_ROW)
    phrase = F.array_join(sorted_fragments["words"], " ").alias("phrase")
    return (
        path_edges.groupBy("lang", "count", *row_keys)
        .agg(phrase)
        .select("lang", "phrase", "count")
    )


def _max_extension_counts(graph: PhraseGraph) -> DataFrame:
    """Return the max count of each ``phrase``'s frequent one-word extensions as ``extended``.

    Longer extensions cannot be more frequent. For paths, only the two end nodes matter.
    """
    paths = graph.paths.withColumn("words", F.lit(graph.longest))
    extensions = paths.unionByName(graph.shorter.drop("is_inner")).filter("words > 2")
    prefix_or_suffix = F.explode(
        F.array(_take_words(F.col("words") - 1), _take_words(1 - F.col("words")))
    )
    subphrases = extensions.select("lang", prefix_or_suffix.alias("phrase"), "count")
    return subphrases.groupBy("lang", "phrase").agg(F.max("count").alias("extended"))


def _min_score_splits(candidates: DataFrame, non_inner_phrases: DataFrame) -> DataFrame:
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    )
    parts = {"left_count": F.col("cut"), "right_count": F.col("cut") - F.col("words")}
    for name, words in parts.items():
        counts = non_inner_phrases.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(name)
        )
        splits = splits.withColumn("part", _take_words(words))
        splits = skew_aware_join(splits, counts, ["lang", "part"], "left")
        # An unmatched part is an inner node of the phrase's own path, so it has the same count.
        splits = splits.withColumn(name, F.coalesce(name, "count"))
    count, left, right = (
        F.col(name).cast("decimal(19, 0)") for name in ("count", *parts)
    )
    score = F.call_function("div", count * count * FULL_SCORE, left * right).alias(
        "score"
    )
    min_split = F.min(F.struct(score, "cut", *parts)).alias("weakest")
    return (
        splits.groupBy("lang", "phrase", "count")
        .agg(min_split)
        .select(
            "lang",
            "phrase",
            "count",
            *(f"weakest.{name}" for name in (*parts, "score")),
        )
    )

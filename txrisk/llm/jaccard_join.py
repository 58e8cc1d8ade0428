"""Exact Jaccard similarity self-join on word shingles, using prefix filtering (Xiao, Wang, Lin and Yu, 2008).

Shingles are sorted by ascending frequency. Any two sets that meet the threshold share a shingle in their short
prefixes, so candidates are generated by joining on prefix shingles and pruned with length, positional and suffix
filters. Each distinct candidate pair is then verified once against the full sets. Documents with identical sets are
collapsed to a single representative.

A large cluster of near-duplicates has a quadratic number of edges, but a linear number is enough to connect it.
:func:`mark_near_copies` therefore verifies a few likely candidates per set first, and then only the remaining
candidate pairs that are not yet connected.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add, and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from txrisk.llm import shingles
from txrisk.llm.blocks import Blocks, Columns
from txrisk.llm.frames import (
    corpus_sort_key,
    isolate_columns,
    store,
    materialize_with_count,
)
from txrisk.operators.components import connected_components
from txrisk.operators.slicing import Slicing, broadcast_if_small, look_up
from txrisk.settings import Setting

# Target number of postings per task for a single prefix shingle. More frequent shingles are salted.
POSTINGS_PER_TASK = Setting("spark.txrisk.llm.postingsPerTask", 500)

_MAX_SALTS = 100_000


def mark_near_copies(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` to rows with ``doc_id`` and ``text``.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set of shingles of
    ``words`` words, as 64-bit hashes; a shorter text is a single shingle. Two documents are near-duplicates if the
    Jaccard similarity of their sets is at least ``threshold``, compared using integer arithmetic. A text that is null
    or has no words has an empty set and matches nothing.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` marks exactly one row with
    that id per component. Null ids sort last. Rows that share an id are still treated as separate documents.
    """
    join = _Join.prepare(docs, words, threshold)
    checked_pairs, edges = join.verify(join.likely_pairs())
    components = materialize_with_count(
        connected_components(edges.select("left", "right")), "components"
    )
    _, new_edges = join.verify(
        join.unconnected_pairs(*components).join(
            checked_pairs, ["left", "right"], "left_anti"
        )
    )
    if not new_edges.isEmpty():
        all_edges = components[0].union(new_edges.select("left", "right"))
        components = materialize_with_count(
            connected_components(all_edges), "components"
        )

    def sort_by_row_number(_: pa.Table, results: pa.Table) -> Columns:
        results = results.sort_by("row_no")
        return {name: results[name] for name in results.column_names}

    schema = "n_shingles long, component_id long, component_size long, kept boolean"
    return join.blocks.annotate(
        sort_by_row_number, [], schema, join.verdicts(*components)
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, returning the one row per component that :func:`mark_near_copies` keeps unchanged."""
    df, restore = isolate_columns(docs, "doc_id", "text")
    return restore(mark_near_copies(df, words, threshold).filter("kept"))


def find_similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets and the document-to-set mapping; see :func:`mark_near_copies`.

    The pairs have ``left``, ``right`` (two set ids), ``intersection`` and ``union``. The mapping has ``doc_id`` and
    ``set_id``; documents with the same ``set_id`` also match each other. Cost grows with the number of similar pairs.
    """
    join = _Join.prepare(docs, words, threshold)
    empty_components = docs.sparkSession.range(0).selectExpr(
        "id AS node", "id AS component"
    )
    _, edges = join.verify(join.unconnected_pairs(empty_components, 0))
    singletons = join.profiles.filter("digest IS NULL").selectExpr(
        "doc_id", "row_no AS set_id"
    )
    return edges, join.members.select("doc_id", "set_id").unionByName(singletons)


@dataclass(frozen=True)
class _Join:
    """Intermediate tables for one self-join. A set's id is the row number of its representative document.

    ``members`` maps each document that could have a match to its set. ``postings`` is an inverted index with one row
    per prefix shingle per set; its ``entry`` struct holds the fields that the filters need.
    """

    blocks: Blocks
    threshold: Fraction
    profiles: DataFrame
    members: DataFrame
    postings: DataFrame

    @classmethod
    def prepare(cls, docs: DataFrame, words: int, threshold: float) -> "_Join":
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        if words < 1 or not 0 < exact_threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and the threshold lies above 0 and at most at 1."
            )
        # Shingles rarely repeat within a block, so larger blocks would use more memory without reducing shuffle volume.
        blocks = Blocks.of(docs, "doc_id", "text", fill=0.4)
        profiles = store(shingles.profiles(blocks, words, exact_threshold), "profiles")
        candidate_docs = profiles.filter("digest IS NOT NULL")
        sets, set_count = materialize_with_count(
            candidate_docs.groupBy("digest").agg(F.min("row_no").alias("set_id")),
            "sets",
        )
        members = look_up(
            candidate_docs.drop("shared", "prefix"),
            sets,
            set_count,
            ["digest"],
            "row_no",
        )

        representatives = broadcast_if_small(
            sets.selectExpr("set_id AS row_no"), set_count
        )
        prefixes = candidate_docs.join(representatives, "row_no", "left_semi").select(
            "row_no", "size", inline("prefix")
        )
        salt_count = least(
            ceil(col("frequency") / POSTINGS_PER_TASK.get(blocks.spark)),
            lit(_MAX_SALTS),
        )
        relative_position = (col("position") / col("size")).cast("float").alias("depth")
        postings = prefixes.select(
            "shingle",
            salt_count.alias("salts"),
            pmod(xxhash64("shingle", "row_no"), salt_count).alias("salt"),
            struct(
                relative_position,
                col("row_no").alias("set_id"),
                "size",
                "position",
                "suffix",
            ).alias("entry"),
        )
        # Most prefix shingles occur in only one set (a text and its exact duplicates), so they cannot produce a pair.
        shared_shingles = (
            postings.groupBy("shingle").count().filter("count > 1").drop("count")
        )
        postings = look_up(
            postings,
            *materialize_with_count(shared_shingles, "contested"),
            ["shingle"],
            "entry",
        )
        return cls(
            blocks, exact_threshold, profiles, members, store(postings, "postings")
        )

    def likely_pairs(self) -> DataFrame:
        """Generate up to three candidates per set: the likely original of its cluster and two neighbouring sets.

        Edits introduce rare shingles, which sort first, so common shingles appear earlier in less edited copies.
        """
        earliest_postings = self.postings.groupBy("shingle", "salts").agg(
            F.min("entry").alias("other")
        )
        earliest_pairs = self.postings.join(
            _replicate_across_salts(earliest_postings), ["shingle", "salt"]
        ).filter(self._passes_filters())
        originals = earliest_pairs.groupBy("entry.set_id").agg(
            min_by("other.set_id", struct("other.depth", "other.set_id"))
        )

        previous_entry = lag("entry").over(
            Window.partitionBy("shingle", "salt").orderBy("entry.size", "entry.set_id")
        )
        adjacent_pairs = self.postings.withColumn("other", previous_entry).filter(
            self._passes_filters()
        )
        neighbours = adjacent_pairs.groupBy("entry.set_id").agg(
            array(F.min("other.set_id"), F.max("other.set_id")).alias("ends")
        )
        return _canonicalize_pairs(
            originals.union(neighbours.select("set_id", explode("ends")))
        )

    def unconnected_pairs(self, components: DataFrame, node_count: int) -> DataFrame:
        """Generate all candidate pairs whose sets are in different components.

        For each shingle, only the sets outside its largest component are used as probes.
        """
        labelled = _with_component(
            self.postings.withColumn("set_id", col("entry.set_id")),
            components,
            node_count,
        )
        component_sizes = labelled.groupBy("shingle", "salts", "component").count()
        largest = component_sizes.groupBy("shingle", "salts").agg(
            max_by("component", struct("count", "component")).alias("largest"),
            count("*").alias("components"),
        )
        multi_component_postings = labelled.join(
            _replicate_across_salts(largest.filter("components > 1")),
            ["shingle", "salt"],
        )
        multi_component_postings = store(
            multi_component_postings.withColumn("probes", expr("component <> largest")),
            "divided",
        )

        probes = multi_component_postings.filter("probes").selectExpr(
            "shingle", "salts", "entry AS other", "component AS origin"
        )
        joined = multi_component_postings.join(
            _replicate_across_salts(probes), ["shingle", "salt"]
        )
        cross_component_pairs = joined.filter(
            "component <> origin AND (NOT probes OR set_id < other.set_id)"
        )
        return _canonicalize_pairs(
            cross_component_pairs.filter(self._passes_filters()).select(
                "set_id", "other.set_id"
            )
        )

    def verify(self, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize the distinct candidate pairs and return them along with the subset that meets the threshold."""
        pairs, pair_count = materialize_with_count(candidates, "candidates")
        joined = pairs
        for side in ("left", "right"):
            sets = self.profiles.selectExpr(
                f"row_no AS {side}", f"size AS {side}_size", f"shared AS {side}_shared"
            )
            candidate_sets = sets.join(
                broadcast_if_small(pairs.select(side).distinct(), pair_count),
                side,
                "left_semi",
            )
            slicing = Slicing.plan(
                pairs, [side], row_id=xxhash64("left", "right"), row_count=pair_count
            )
            joined = slicing.look_up(joined, candidate_sets)

        intersection = arrow_udf(_intersection_sizes, "long").asNondeterministic()(
            "left_shared", "right_shared"
        )
        union = expr("left_size + right_size - intersection").alias("union")
        overlaps = joined.withColumn("intersection", intersection).select(
            "left", "right", "intersection", union
        )
        return pairs, store(
            overlaps.filter(self._reaches(col("intersection"), col("union"))), "links"
        )

    def verdicts(self, components: DataFrame, node_count: int) -> DataFrame:
        """Return the shingle count, component id, component size and ``kept`` flag for each row of each block."""
        members = store(
            _with_component(self.members, components, node_count, "row_no"), "members"
        )
        representatives = members.groupBy("component").agg(
            F.min(corpus_sort_key("row_no")).alias("head"), count("*").alias("n")
        )
        joined = look_up(
            members,
            *materialize_with_count(representatives, "heads"),
            ["component"],
            "row_no",
        )
        return (
            joined.selectExpr(
                "block", "row_no", "size", "head.doc_id", "n", "row_no = head.row_no"
            )
            .union(
                self.profiles.filter("digest IS NULL").selectExpr(
                    "block", "row_no", "size", "doc_id", "1L", "true"
                )
            )
            .toDF(
                "block",
                "row_no",
                "n_shingles",
                "component_id",
                "component_size",
                "kept",
            )
        )

    def _passes_filters(self) -> Column:
        """Check whether ``entry`` and ``other`` could meet the threshold, assuming this is their first shared shingle.

        The bounds may be too low at a later shingle, but this is safe because the pair is also checked at the first.
        """
        entry, other = col("entry"), col("other")
        total_size = entry["size"] + other["size"]
        length_bound = least(entry["size"], other["size"])
        position_bound = least(
            entry["size"] - entry["position"], other["size"] - other["position"]
        )
        suffix_bound = 1 + reduce(
            add,
            (
                least(entry["suffix"][zone], other["suffix"][zone])
                for zone in range(shingles.ZONES)
            ),
        )
        conditions = (
            self._reaches(bound, total_size - bound)
            for bound in (length_bound, position_bound, suffix_bound)
        )
        return reduce(and_, conditions, entry["set_id"] != other["set_id"])

    def _reaches(self, intersection: Column, union: Column) -> Column:
        return (
            intersection.cast("long") * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def _replicate_across_salts(df: DataFrame) -> DataFrame:
    return df.withColumn("salt", explode(sequence(lit(0), col("salts") - 1))).drop(
        "salts"
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.toDF("a", "b")
        .select(least("a", "b").alias("left"), greatest("a", "b").alias("right"))
        .distinct()
    )


def _with_component(
    df: DataFrame, components: DataFrame, node_count: int, row_id: str = "shingle"
) -> DataFrame:
    """Add the component of each row's set. A set with no edges is its own component."""
    joined = look_up(
        df,
        components.withColumnRenamed("node", "set_id"),
        node_count,
        ["set_id"],
        row_id,
        "left",
    )
    return joined.withColumn("component", coalesce("component", "set_id"))


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    set_pairs = (
        (a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(left, right)
    )
    return pa.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs],
        pa.int64(),
    )

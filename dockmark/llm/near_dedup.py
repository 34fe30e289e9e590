"""Near-duplicate document detection based on the Jaccard similarity of word shingles.

Candidate pairs from an LSH forest are merged into candidate clusters, called families. If a large region spans
several families, exact prefix filtering over all its members connects those that could still match. Only the
texts of family members are read again, and matches are verified on full shingle sets. Nearly every family fits in
one block. A larger one is first matched against its best-connected members (hubs). Any node still outside its largest
component is then compared, in tiles, with every member it could match, so no match within a family is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    base64,
    ceil,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from dockmark.llm.batches import Batches, to_numpy, rebatch_by_bytes
from dockmark.llm.corpus import select_id_and_text
from dockmark.llm.links import (
    find_components,
    repartition_and_group,
    group_into_tiles,
    with_component_id,
)
from dockmark.llm.lsh_forest import (
    PLACEMENT_SCHEMA,
    LSHForest,
    find_candidate_pairs,
    find_unresolved_nodes,
)
from dockmark.llm.shingles import (
    hash_shingles,
    compute_minhash_signatures,
    count_shared_shingles,
)
from dockmark.operators.graphs import label_local_components
from dockmark.operators.relational import (
    skew_join,
    join_without_broadcast,
    top_per_group,
)
from dockmark.shipping import register_module_by_value
from dockmark.workspace import save_with_metrics, save_table

register_module_by_value(__name__)

_BATCH_BYTES = 2**20
_DOCUMENTS_PER_BLOCK = 1024
_HUBS_PER_FAMILY = 32

# With at most this many nodes outside the largest components, comparing them with their entire
# families is cheaper than prefix filtering first.
_FEW_OUTSIDERS = 1024


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    block_bytes: int = 4 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row; ``kept`` marks each component's smallest id.

    Documents match if their shingle sets have a Jaccard similarity of at least ``threshold``. Every match is
    verified exactly, and a pair right at the threshold is missed with a probability of about ``miss_rate``.
    ``block_bytes`` sets how much text a task compares at once and does not affect the result.

    Null texts and texts with no words never match. Duplicate rows each get the same result.
    A row with a null id is matched normally, but is kept only if every id in its component is null.
    Long texts are compared in full, other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    forest = LSHForest(threshold, miss_rate)
    verifier = _ComponentVerifier(shingle_words, threshold, block_bytes)
    texts = select_id_and_text(docs, id_col, text_col)
    # Identical texts map to one node, identified by the first 120 bits of their SHA-256 hash.
    texts = texts.withColumn("node", base64(unhex(substring(sha2("text", 256), 1, 30))))
    signature_fn = partial(
        _compute_signatures, shingle_words=shingle_words, forest=forest
    )
    signatures = save_table(
        texts.mapInArrow(
            signature_fn,
            f"doc_id long, node string, n_shingles long, {PLACEMENT_SCHEMA}",
        )
    )

    has_words = col("n_shingles") > 0
    nodes = save_table(
        top_per_group(
            signatures.where(has_words), ["node"], [asc_nulls_last("doc_id")], 1
        )
    )
    families = _find_families(find_candidate_pairs(nodes, forest))
    unresolved, metrics = save_with_metrics(
        find_unresolved_nodes(nodes, families, forest), save_table, count=count("*")
    )
    if metrics["count"]:
        prefix_edges = verifier.ties(_join_texts(unresolved, nodes, texts)).where(
            col("node") != col("centre")
        )
        families = _find_families(families.union(prefix_edges))
    components = verifier.components(_join_texts(families, nodes, texts))

    doc_nodes = signatures.select(
        "doc_id", "n_shingles", when(has_words, col("node")).alias("node")
    )
    return with_component_id(doc_nodes, components, "doc_id").drop("node")


def _find_families(edges: DataFrame) -> DataFrame:
    return find_components(edges).withColumnRenamed("component", "family")


def _join_texts(
    selected_nodes: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    # Including the id in the join key avoids skew from identical texts and filters out the duplicates.
    row_id = zeroifnull("doc_id").alias("row")
    # Materialize the keys so Spark knows their size and can broadcast them if small, avoiding a shuffle of the texts.
    join_keys = save_table(nodes.select("node", row_id).join(selected_nodes, "node"))
    selected_texts = texts.select("node", row_id, "text").join(
        join_keys, ["node", "row"]
    )
    return save_table(selected_texts.dropDuplicates(["node", "row"]).drop("row"))


def _iter_shingle_sets(
    batches: Batches, shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        yield batch, *hash_shingles(batch["text"], shingle_words)


def _compute_signatures(
    batches: Batches, shingle_words: int, forest: LSHForest
) -> Batches:
    for batch, hashes, sizes in _iter_shingle_sets(batches, shingle_words):
        placements = forest.places(
            compute_minhash_signatures(hashes, sizes, forest.hash_functions)
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "node": batch["node"], "n_shingles": sizes}
            | placements
        )


def _explode_shingles(batches: Batches, shingle_words: int) -> Batches:
    for batch, hashes, sizes in _iter_shingle_sets(batches, shingle_words):
        row_indices = np.repeat(np.arange(len(batch)), sizes)
        nodes = batch["node"].take(row_indices)
        yield pa.record_batch(
            {"shingle": hashes.view(np.int64), "node": nodes, "n": sizes[row_indices]}
        )


@dataclass(frozen=True)
class _ComponentVerifier:
    """Finds the exact connected components within each family of ``members (node, text, family)``."""

    shingle_words: int
    threshold: float
    block_bytes: int

    def components(self, members: DataFrame) -> DataFrame:
        """Return ``(node, component)`` for every member."""
        block_counts = members.groupBy("family").agg(
            ceil(F.sum(self._weight()) / self.block_bytes).alias("blocks")
        )
        members = skew_join(members, block_counts, ["family"])
        blocks = members.withColumns(
            {"block": pmod(xxhash64("node"), "blocks"), "is_probe": lit(True)}
        )
        is_split = col("blocks") > 1
        local_components = self._link(repartition_and_group(blocks, "family", "block"))
        local_components, metrics = save_with_metrics(
            local_components, save_table, split=count_if(is_split)
        )
        resolved = local_components.where(~is_split).select("node", "component")
        if not metrics["split"]:
            return resolved
        return resolved.union(
            self._across_blocks(
                save_table(members.where(is_split)), local_components.where(is_split)
            )
        )

    def _across_blocks(
        self, members: DataFrame, local_components: DataFrame
    ) -> DataFrame:
        hubs = top_per_group(
            local_components,
            ["family"],
            [desc("linked_share"), col("node")],
            _HUBS_PER_FAMILY,
        )
        components = find_components(
            local_components.select("node", "component").union(
                self._probe(members, hubs)
            )
        )
        assignments = save_table(
            local_components.drop("component").join(components, "node")
        )
        sizes = assignments.groupBy("family", "component").count()
        largest_components = top_per_group(
            sizes, ["family"], [desc("count"), col("component")], 1
        ).select("component")
        remaining_nodes = skew_join(
            assignments, largest_components, ["component"], "left_anti"
        ).select("node")
        remaining_nodes, metrics = save_with_metrics(
            remaining_nodes, save_table, count=count("*")
        )
        if not metrics["count"]:
            return assignments.select("node", "component")
        if metrics["count"] > _FEW_OUTSIDERS:
            refined_families = _find_families(self.ties(members))
            members = save_table(
                join_without_broadcast(
                    members.drop("family"), refined_families, ["node"]
                )
            )
        return find_components(
            assignments.select("node", "component").union(
                self._probe(members, remaining_nodes)
            )
        )

    def ties(self, members: DataFrame) -> DataFrame:
        """Return candidate edges ``(node, centre)`` using prefix filtering (Xiao et al., 2008).

        Matching pairs always stay connected. With shingles sorted rarest first, the overlap of two sets is
        bounded by either set's suffix from their first shared shingle. Only a shingle in a short enough prefix
        can therefore connect documents, which separates pages that merely share a template.
        """
        shingles = members.select("node", "text").mapInArrow(
            partial(_explode_shingles, shingle_words=self.shingle_words),
            "shingle long, node string, n long",
        )
        with_counts = join_without_broadcast(
            shingles, shingles.groupBy("shingle").count(), ["shingle"]
        )
        rank = (
            row_number().over(Window.partitionBy("node").orderBy("count", "shingle"))
            - 1
        )

        def can_match(other_size: Column) -> Column:
            return _is_similar(
                col("n") - col("rarer"), col("rarer") + other_size, self.threshold
            )

        probe_prefixes = save_table(
            with_counts.withColumn("rarer", rank).where(
                can_match(col("n") - col("rarer"))
            )
        )
        # The smaller set of a matching pair can use a shorter prefix, since the other set is at least as large.
        index_prefixes = probe_prefixes.where(can_match(col("n"))).groupBy("shingle")
        centres = index_prefixes.agg(
            F.min("node").alias("centre"), F.min("n").alias("smallest")
        )
        edges = join_without_broadcast(probe_prefixes, centres, ["shingle"]).where(
            can_match(col("smallest"))
        )
        return edges.select("node", "centre").distinct()

    def _probe(self, members: DataFrame, probe_nodes: DataFrame) -> DataFrame:
        """Return edges that preserve the connectivity of all matches between ``probe_nodes`` and their families."""
        probes = members.join(probe_nodes, "node", "left_semi").withColumn(
            "is_probe", lit(True)
        )
        combined = probes.unionByName(members.withColumn("is_probe", lit(False)))
        return self._link(
            group_into_tiles(combined, "family", self._weight(), self.block_bytes)
        ).select("node", "component")

    def _weight(self) -> Column:
        return greatest(
            octet_length("text"), lit(self.block_bytes // _DOCUMENTS_PER_BLOCK)
        )

    def _link(self, groups: GroupedData) -> DataFrame:
        link_fn = partial(
            _link_group, shingle_words=self.shingle_words, threshold=self.threshold
        )
        schema = "node string, family string, blocks long, component string, linked_share double"
        return groups.applyInArrow(lambda group: link_fn(group), schema)


def _is_similar[T: (Column, np.ndarray)](
    intersection: T, union: T, threshold: float
) -> T:
    """Check Jaccard similarity in integer arithmetic, so rounding never drops a pair exactly at the threshold."""
    ratio = Fraction(threshold).limit_denominator(10**6)
    return intersection * ratio.denominator >= union * ratio.numerator


def _link_group(group: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    """Compare a group's probes with all of its rows and label each node with its component within the group."""
    probes = np.flatnonzero(to_numpy(group["is_probe"]))
    overlaps, set_sizes = count_shared_shingles(
        group["text"].combine_chunks(), shingle_words, probes
    )
    probe_idx, row_idx = np.nonzero(
        _is_similar(overlaps, set_sizes[probes, None] + set_sizes - overlaps, threshold)
    )
    output_columns = {name: group[name] for name in ("node", "family", "blocks")} | {
        "component": group["node"].take(
            label_local_components(probes[probe_idx], row_idx, len(group))
        ),
        "linked_share": np.bincount(row_idx, minlength=len(group)) / len(group),
    }
    return pa.table(output_columns).take(
        np.unique(to_numpy(group["node"]), return_index=True)[1]
    )

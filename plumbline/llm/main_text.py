"""Extract the main text of web pages with a conditional random field (CRF) over each page's DOM tree.

Each element is labelled *content*, *boilerplate*, or *frame* (a container of both); text blocks are never
frames. Parent-child potentials propagate evidence in both directions, so a short line in an article is kept
and a long paragraph in a sidebar is dropped. Blocks with a content marginal of at least 0.5 are kept.

Tags, class and id words, and positions are all hashed features with learned weights, so no single one decides
the label. The model trains on pages with known main text: your own, those from ``page_layouts``, or both.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm.page_features import (
    NUM_BUCKETS,
    FeatureHasher,
    bucket,
    extract_name_features,
)
from plumbline.llm.page_layouts import BOILERPLATE_NAMES, generate_synthetic_pages
from plumbline.llm.page_tree import TEXT_TAG, Node, parse_page
from plumbline.llm.sparse import SparseRows
from plumbline.llm.tasks import (
    BroadcastModel,
    flatten_lists,
    to_list_array,
    map_texts,
    split_batches,
    sanitize_text,
)
from plumbline.llm.tree_crf import TreeCrf, Trees, fit_tree_crf
from plumbline.runtime import drops_intermediates, materialize

FRAME, CONTENT, BOILERPLATE = range(3)

# Initial weights for training: each feature's log-odds of content versus boilerplate.
_PRIOR_ODDS = {
    "text": -1.0,
    "text inside": 2.0,
    "text outside": -3.0,
    "text headline": 3.0,
    "text body": 3.0,
    "text links 4": -3.0,
    "text aside": -7.0,
    **dict.fromkeys(
        extract_name_features("class", " ".join(BOILERPLATE_NAMES.values())), -3.5
    ),
    **dict.fromkeys(
        extract_name_features(
            "class", f"{BOILERPLATE_NAMES['advert']} {BOILERPLATE_NAMES['comments']}"
        ),
        -6.0,
    ),
}
_PRIOR_TRANSITIONS = ((-0.7, -0.7, -0.7), (-6.0, 0.0, -6.0), (-6.0, -6.0, 0.0))
_PAGES_PER_TASK = 500
_NODE_COLUMNS = ("parents", "depths", "is_text", "sizes")


def _build_prior() -> TreeCrf:
    weights = np.zeros((3, NUM_BUCKETS))
    weights[CONTENT, list(map(bucket, _PRIOR_ODDS))] = list(_PRIOR_ODDS.values())
    return TreeCrf(weights, np.array(_PRIOR_TRANSITIONS))


PRIOR = _build_prior()


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_pages`` caps the sample, and ``stiffness`` regularizes toward the prior."""

    max_pages: int = 2_000
    stiffness: float = 1.0
    steps: int = 30


def extract_main_text(pages: DataFrame, model: TreeCrf) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines in document order; ``<br>`` ends a block. Pages that are null, empty or have no
    content yield an empty string. Pages are parsed in full regardless of size or depth. Null ids, null URLs
    and duplicate rows pass through. Empty input returns no rows.
    """
    broadcast_model = BroadcastModel(pages.sparkSession, (model, FeatureHasher()))

    def extract_batch(htmls: list[str]) -> list[list[str]]:
        (crf, hasher), parsed_pages = broadcast_model.get(), [
            parse_page(html) for html in htmls
        ]
        is_content = iter(
            (
                crf.infer(_build_trees(_described(parsed_pages, hasher)))[0][:, CONTENT]
                >= 0.5
            ).tolist()
        )
        content_nodes = (compress(nodes, is_content) for nodes in parsed_pages)
        return [
            [
                "\n".join(node.text for node in nodes if node.text)
                for nodes in content_nodes
            ]
        ]

    html_df = pages.select(
        F.struct("page_id", "url").alias("page"), F.col("html").alias("text")
    )
    return map_texts(html_df, extract_batch, "text string", "page").select(
        "page.*", "text"
    )


@drops_intermediates()
def fit_extractor(
    labelled: DataFrame, training: TrainingConfig = TrainingConfig()
) -> TreeCrf:
    """Train the model on pages with ``html`` and ``main_text``, skipping rows where either is null.

    A block is labelled content if it equals a line of the main text. An element takes the label shared by
    all its blocks, or frame otherwise. Pages are parsed once. At each step, every task sums the gradient over
    its partition, and only these partial sums are collected to the driver. Empty input returns the prior.
    """
    text_cols = {name: sanitize_text(name) for name in ("html", "main_text")}
    sampled_df = _sample_pages(
        labelled.select(*text_cols).dropna().withColumns(text_cols), training.max_pages
    )
    schema = ", ".join(
        f"{name} array<int>" for name in (*_NODE_COLUMNS, "buckets", "states")
    )
    num_partitions = -(-training.max_pages // _PAGES_PER_TASK)
    examples = materialize(
        sampled_df.repartition(num_partitions).mapInArrow(_build_examples, schema)
    )
    # Only the weights of observed features can change, so only those are sent to the executors.
    counts_df = (
        examples.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
    )
    active_buckets, bucket_counts = (
        column.to_numpy() for column in counts_df.toArrow().sort_by("bucket")
    )
    if not len(active_buckets):
        return PRIOR

    def compute_likelihood(model: TreeCrf) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bucket_to_column = np.zeros(NUM_BUCKETS, np.int64)
            total = np.zeros(model.packed().size + 1)
            bucket_to_column[active_buckets] = np.arange(len(active_buckets))
            for batch in split_batches(batches, "buckets"):
                trees = _build_trees(batch)
                features = trees.features._replace(
                    buckets=bucket_to_column[trees.features.buckets]
                )
                total += model.likelihood(
                    trees._replace(features=features), flatten_lists(batch["states"])[0]
                )
            yield pa.record_batch({"total": [total.tobytes()]})

        return sum(
            np.frombuffer(row.total)
            for row in examples.mapInArrow(sum_partition, "total binary").collect()
        )

    initial_model = TreeCrf(PRIOR.weights[:, active_buckets], PRIOR.transitions)
    weights = PRIOR.weights.copy()
    fitted_model = fit_tree_crf(
        compute_likelihood,
        initial_model,
        bucket_counts,
        training.stiffness,
        training.steps,
    )
    weights[:, active_buckets] = fitted_model.weights
    return TreeCrf(weights, fitted_model.transitions)


@drops_intermediates()
def layout_extractor(
    spark: SparkSession, training: TrainingConfig = TrainingConfig()
) -> TreeCrf:
    """Train the model on synthetic pages only, for use when no labelled data is available."""
    return fit_extractor(
        materialize(generate_synthetic_pages(spark, training.max_pages)), training
    )


def _described(pages: Sequence[list[Node]], hasher: FeatureHasher) -> pa.RecordBatch:
    """Featurize pages into one row each, with per-node ``_NODE_COLUMNS`` lists and flattened ``buckets``."""
    nodes = list(chain.from_iterable(pages))
    node_counts = list(map(len, pages))
    buckets = [node_buckets for page in pages for node_buckets in hasher.buckets(page)]
    node_rows = [
        (node.parent, node.depth, node.tag == TEXT_TAG, len(node_buckets))
        for node, node_buckets in zip(nodes, buckets)
    ]
    columns = dict(zip(_NODE_COLUMNS, np.array(node_rows, np.int32).T))
    page_sizes = np.add.reduceat(columns["sizes"], np.cumsum(node_counts) - node_counts)
    list_columns = {
        name: to_list_array(values, node_counts) for name, values in columns.items()
    }
    list_columns["buckets"] = to_list_array(
        np.fromiter(chain.from_iterable(buckets), np.int32), page_sizes
    )
    return pa.record_batch(list_columns)


def _build_trees(pages: pa.RecordBatch) -> Trees:
    (parents, node_counts), (depths, _), (is_text, _), (sizes, _) = (
        flatten_lists(pages[n]) for n in _NODE_COLUMNS
    )
    buckets = flatten_lists(pages["buckets"])[0]
    rows = np.repeat(np.arange(len(sizes)), sizes)
    allowed_states = np.ones((len(sizes), 3), bool)
    allowed_states[:, FRAME] = is_text == 0
    parents = parents + np.repeat(np.cumsum(node_counts) - node_counts, node_counts)
    return Trees(
        parents,
        depths,
        SparseRows(len(sizes), rows, buckets, np.ones(len(rows))),
        allowed_states,
    )


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = FeatureHasher()
    for batch in split_batches(batches, "html"):
        parsed_pages = [parse_page(html) for html in batch["html"].to_pylist()]
        states = pa.array(
            map(_label_nodes, parsed_pages, batch["main_text"].to_pylist()),
            pa.list_(pa.int32()),
        )
        yield _described(parsed_pages, hasher).append_column("states", states)


def _label_nodes(nodes: list[Node], main_text: str) -> list[int]:
    content_lines = set(main_text.split("\n"))
    subtree_labels = [set() for _ in nodes]
    for node, labels in zip(reversed(nodes), reversed(subtree_labels)):
        if node.text:
            labels.add(CONTENT if node.text in content_lines else BOILERPLATE)
        subtree_labels[node.parent] |= labels
    return [min(labels) if len(labels) == 1 else FRAME for labels in subtree_labels]


def _sample_pages(pages: DataFrame, count: int) -> DataFrame:
    """Return a deterministic sample of distinct pages. Only row hashes are sorted, not the pages themselves."""
    hashed_df = pages.withColumn("draw", F.xxhash64(*pages.columns))
    sampled_hashes = hashed_df.select("draw").distinct().orderBy("draw").limit(count)
    return hashed_df.join(F.broadcast(sampled_hashes), "draw").distinct().drop("draw")

"""Fuzzy-match documents that reconciliation cannot match by name to misspelled master rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.functions.text import normalize_text
from plumbline.operators.relational import lookup_join, union_by_name
from plumbline.runtime import materialize


def near_name_matches(register: DataFrame, master: DataFrame) -> DataFrame:
    """Suggest the closest unmatched master row for each register name missing from the master.

    Names are trimmed and lower-cased, and match within an edit distance of one; ties go to the lowest
    row number. If there is no match, ``master_row``, ``master_name`` and ``edits`` are null.

    Document codes differ in only a few characters, so coarser blocking would pair nearly all of them.
    Instead, each name generates blocking keys that two names share only if they are at most one
    edit apart. The best row per key is selected before the join, so the join never fans out.
    """
    unmatched_names = materialize(_find_unmatched_names(register, master))
    documents = unmatched_names.filter("is_registered").withColumnRenamed(
        "name", "doc_name"
    )
    candidates = unmatched_names.filter("NOT is_registered")

    allowed_lengths = documents.selectExpr(
        "project",
        "explode(sequence(length(spelling) - 1, length(spelling) + 1)) AS length",
    ).distinct()
    candidates_with_length = candidates.withColumn("length", F.length("spelling"))
    filtered_candidates = lookup_join(
        candidates_with_length, allowed_lengths, ["project", "length"], "left_semi"
    )

    blocking_key = ["project", "edits", "before", "after"]
    best_per_key = (
        _build_fuzzy_match_keys(filtered_candidates)
        .groupBy(*blocking_key)
        .agg(F.min("row_no").alias("master_row"))
    )
    best_matches = (
        _build_fuzzy_match_keys(documents)
        .join(best_per_key, blocking_key)
        .groupBy("project", "name_id")
        .agg(F.min(F.struct("edits", "master_row")).alias("best"))
        .select("project", "name_id", "best.*")
    )
    master_rows = candidates.selectExpr(
        "project", "row_no AS master_row", "name AS master_name", "spelling AS other"
    )
    suggestions = best_matches.join(master_rows, ["project", "master_row"]).join(
        documents, ["project", "name_id"]
    )
    verified_matches = suggestions.filter(
        "levenshtein(spelling, other, 1) = edits"
    ).drop("doc_name")
    return documents.join(verified_matches, ["project", "name_id"], "left").select(
        "project", "doc_name", "master_row", "master_name", "edits"
    )


def _find_unmatched_names(register: DataFrame, master: DataFrame) -> DataFrame:
    """Return the distinct names found in only one input, with the first ``row_no`` for master names."""
    all_names = union_by_name(
        [
            register.selectExpr("project", "doc_name AS name", "true AS is_registered"),
            master.selectExpr(
                "project", "task_name AS name", "false AS is_registered", "row_no"
            ),
        ]
    )
    return (
        all_names.filter("name IS NOT NULL")
        .groupBy("project", "name")
        .agg(
            F.bool_or("is_registered").alias("is_registered"),
            F.min("row_no").alias("row_no"),
        )
        .filter("NOT is_registered OR row_no IS NULL")
        .withColumns(
            {"spelling": normalize_text("name"), "name_id": F.unhex(F.sha1("name"))}
        )
    )


def _build_fuzzy_match_keys(names: DataFrame) -> DataFrame:
    """Build blocking keys: the prefix and suffix hashes around a zero- or one-character gap at each position.

    Two one-character gaps match on a substitution; a one-character gap matches an empty gap on an
    insertion or deletion. An extra key with ``edits`` = 0 represents the whole normalized name.

    Each character is hashed with its offset from either end, and prefixes and suffixes use rolling
    hashes, so the cost is linear in the name's length.
    """
    # Append a sentinel dot so that the gap at the end of the name has a position.
    characters = names.selectExpr(
        "project",
        "name_id",
        "row_no",
        "posexplode(split(spelling || '.', '')) AS (position, letter)",
    )
    name_window = Window.partitionBy("project", "name_id")
    character_hashes = characters.withColumn(
        "last", F.max("position").over(name_window)
    ).withColumns(
        {
            "front": F.xxhash64("letter", "position"),
            "back": F.expr("xxhash64(letter, last - position)"),
        }
    )
    rolling_hashes = character_hashes.withColumns(
        {
            "before": F.bit_xor("front")
            .over(name_window.orderBy("position"))
            .bitwiseXOR(F.col("front")),
            "rest": F.bit_xor("back").over(name_window.orderBy(F.desc("position"))),
        }
    )
    gap_variants_sql = "stack(3, 1, rest, true, 1, rest ^ back, position < last, 0, rest, position = 0)"
    return rolling_hashes.selectExpr(
        "*", f"{gap_variants_sql} AS (edits, after, fits)"
    ).filter("fits")
